WITH sold AS (
    SELECT store_code, item_color, -sum(qty)::BIGINT AS units_sold,
           coalesce(sum(sales_net_amt), 0)::DECIMAL(18, 6) AS net_sales,
           -sum(amount_lc)::DECIMAL(18, 6) AS cost_of_sales,
           (net_sales - cost_of_sales)::DECIMAL(18, 6) AS margin
    FROM {costed_postings}
    WHERE source = 'sale' AND amount_lc IS NOT NULL
    GROUP BY store_code, item_color
)
SELECT store_code, item_color,
       row_number() OVER (PARTITION BY store_code ORDER BY margin, item_color)::INT AS margin_rank,
       units_sold, net_sales, cost_of_sales, margin
FROM sold
WHERE units_sold > 0
QUALIFY margin_rank <= 10
