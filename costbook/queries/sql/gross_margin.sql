SELECT profit_center, store_type, brand, -sum(qty)::BIGINT AS units_sold,
       coalesce(sum(sales_net_amt), 0) AS net_sales,
       coalesce(sum(sales_retail_amt), 0) AS retail_sales,
       -coalesce(sum(amount_lc), 0) AS cost_of_sales, net_sales - cost_of_sales AS margin,
       count(*) - count(amount_lc) AS uncosted_rows, margin / nullif(net_sales, 0) AS margin_ratio
FROM {costed_postings}
WHERE source = 'sale'
GROUP BY profit_center, store_type, brand
