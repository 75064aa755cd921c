SELECT ap_date, store_code, item_color, max(store_type) AS store_type, max(i.brand) AS brand,
       max(i.fn_season) AS fn_season, sum(qty)::BIGINT AS qty,
       sum(qty * unit_cost)::DECIMAL(18, 6) AS amount, max(unit_cost) AS unit_cost,
       max(i.retail_price) AS retail_price,
       sum(product_cost_amt)::DECIMAL(18, 6) AS product_cost_amt,
       sum(inward_cost_amt)::DECIMAL(18, 6) AS inward_cost_amt,
       sum(sales_net_amt)::DECIMAL(18, 6) AS sales_net_amt,
       sum(sales_retail_amt)::DECIMAL(18, 6) AS sales_retail_amt
FROM {run_valuation} LEFT JOIN {item_master} i ON style_color_code = item_color
GROUP BY ap_date, store_code, item_color
