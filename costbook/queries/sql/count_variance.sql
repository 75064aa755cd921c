WITH counted AS (
    SELECT left(store_code, 4) AS store_code, item_color, sum(qty) AS counted
    FROM {stock_balances}
    WHERE kind = 'count' AND qty > 0 AND count_time = {period} + INTERVAL 1 MONTH
    GROUP BY 1, 2
), pairs AS (
    SELECT store_code, item_color, coalesce(qty, 0) AS book_qty,
           coalesce(counted, 0)::BIGINT AS counted_qty
    FROM {close_store_inventory} FULL JOIN counted USING (store_code, item_color)
)
SELECT store_code, item_color, store_type, book_qty, counted_qty,
       counted_qty - book_qty AS variance_qty,
       (variance_qty * unit_cost)::DECIMAL(18, 6) AS variance_amt
FROM pairs
JOIN {warehouse_master} ON warehouse_code = store_code
LEFT JOIN {weighted_average_cost} USING (store_type, item_color)
WHERE store_type IS NOT NULL AND item_color IS NOT NULL AND counted_qty <> book_qty
