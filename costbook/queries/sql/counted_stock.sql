SELECT (count_time - INTERVAL 1 MONTH)::DATE AS ap_date, store_type, item_color,
       sum(qty)::BIGINT AS stock_qty, sum(amount)::DECIMAL(18, 6) AS stock_amt
FROM {stock_balances} JOIN {warehouse_master} ON warehouse_code = store_code
WHERE kind = 'count' AND qty > 0 AND item_color IS NOT NULL AND store_type IS NOT NULL
  AND count_time = date_trunc('month', count_time)
GROUP BY count_time, store_type, item_color
HAVING count(amount) > 0
