WITH flows AS (
    SELECT store_type, item_color, coalesce(qty, 0) AS units, coalesce(amount_lc, 0) AS amount,
           CASE WHEN change_class = 'Beginning' THEN 'opening'
                WHEN change_class = 'Increase' THEN 'purchased'
                WHEN posting_type = 'InventoryAdjustment' THEN 'adjusted'
                WHEN qty > 0 THEN 'in' ELSE 'out' END AS flow
    FROM {run_valuation}
    WHERE item_color IS NOT NULL
)
SELECT store_type, item_color,
       sum(if(flow = 'opening', units, 0))::BIGINT AS opening_qty,
       sum(if(flow = 'opening', amount, 0))::DECIMAL(18, 6) AS opening_amt,
       sum(if(flow = 'purchased', units, 0))::BIGINT AS purchased_qty,
       sum(if(flow = 'purchased', amount, 0))::DECIMAL(18, 6) AS purchased_amt,
       sum(if(flow = 'in', units, 0))::BIGINT AS moved_in_qty,
       sum(if(flow = 'in', amount, 0))::DECIMAL(18, 6) AS moved_in_amt,
       sum(if(flow = 'out', units, 0))::BIGINT AS moved_out_qty,
       sum(if(flow = 'out', amount, 0))::DECIMAL(18, 6) AS moved_out_amt,
       sum(if(flow = 'adjusted', units, 0))::BIGINT AS adjusted_qty,
       sum(if(flow = 'adjusted', amount, 0))::DECIMAL(18, 6) AS adjusted_amt,
       sum(units)::BIGINT AS closing_qty, sum(amount)::DECIMAL(18, 6) AS closing_amt
FROM flows
GROUP BY ALL
