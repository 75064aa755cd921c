WITH priced AS (
    SELECT l.*,
           coalesce(posting_type IN ('InventoryAdjustment', 'StockinAdjustment'), true) AS exempt,
           CASE WHEN change_class = 'Decrease' AND trim(transfer_stock_type, ' ') <> ''
                THEN sender.unit_cost
                WHEN NOT exempt THEN own.unit_cost END AS unit_cost,
           change_class = 'Decrease' AND NOT exempt AS outflow
    FROM {all_postings} l
    LEFT JOIN {weighted_average_cost} own
        ON own.store_type = l.store_type AND own.item_color = l.item_color
    LEFT JOIN {weighted_average_cost} sender
        ON sender.store_type = l.transfer_stock_type AND sender.item_color = l.item_color
    WHERE l.store_type IS NOT NULL
)
SELECT * EXCLUDE (exempt, outflow) REPLACE (
    if(outflow, qty * unit_cost, amount_dc)::DECIMAL(18, 6) AS amount_dc,
    if(outflow, qty * unit_cost, amount_lc)::DECIMAL(18, 6) AS amount_lc)
FROM priced
