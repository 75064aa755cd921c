SELECT ap_date, store_type, brand, fn_season, sum(qty)::BIGINT AS ttl_qty,
       sum(qty * retail_price)::DECIMAL(18, 6) AS ttl_retail_amt,
       sum(amount)::DECIMAL(18, 6) AS ttl_cost
FROM {run_month}
WHERE qty > 0 AND fn_season IS NOT NULL
GROUP BY ALL
