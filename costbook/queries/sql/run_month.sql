WITH totals AS (
    SELECT store_type, item_color,
           coalesce(sum(qty), 0)::BIGINT AS qty,
           coalesce(sum(amount_lc), 0)::DECIMAL(18, 6) AS amount,
           coalesce(sum(product_cost_amt), 0)::DECIMAL(18, 6) AS product_cost_amt,
           coalesce(sum(inward_cost_amt), 0)::DECIMAL(18, 6) AS inward_cost_amt,
           coalesce(sum(sales_net_amt), 0)::DECIMAL(18, 6) AS sales_net_amt,
           coalesce(sum(sales_retail_amt), 0)::DECIMAL(18, 6) AS sales_retail_amt
    FROM {run_valuation}
    GROUP BY ALL
)
SELECT ap_date, store_type, item_color, pool.brand, fn_season, qty, amount, unit_cost,
       retail_price, stock_qty, stock_amt, product_cost_amt, inward_cost_amt, sales_net_amt,
       sales_retail_amt
FROM {weighted_average_cost} pool
JOIN totals USING (store_type, item_color)
LEFT JOIN {counted_stock} USING (ap_date, store_type, item_color)
LEFT JOIN {item_master} ON style_color_code = item_color
