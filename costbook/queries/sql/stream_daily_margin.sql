WITH book AS (
    SELECT item_color, sum(qty) AS held, coalesce(sum(amount), 0) AS worth
    FROM {stock_balances}
    WHERE kind = 'book' AND ap_date = {period} - INTERVAL 1 MONTH
    GROUP BY ALL
), costs AS (
    SELECT item_color, {share(worth, 1, held)} AS cost FROM book WHERE held > 0
)
SELECT doc_date::DATE AS sale_day, left(warehouse_code, 4) AS store_code, sum(qty)::BIGINT AS units,
       coalesce(sum(amount), 0)::DECIMAL(18, 6) AS net_sales,
       coalesce(sum(qty * cost), 0)::DECIMAL(18, 6) AS provisional_cost,
       sum(if(cost IS NULL, qty, 0))::BIGINT AS uncosted_units,
       (net_sales - provisional_cost)::DECIMAL(18, 6) AS margin
FROM {document_lines} LEFT JOIN costs USING (item_color)
WHERE doc_kind = 'sale' AND reason IS NULL AND doc_date >= {period}
  AND warehouse_code IS NOT NULL AND qty <> 0
GROUP BY 1, 2
