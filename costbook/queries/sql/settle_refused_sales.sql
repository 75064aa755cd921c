WITH sold AS (
    SELECT line_id, w.warehouse_code AS store_code, sku,
           coalesce(v.profit_center, w.profit_center) AS centre, sign * qty AS units,
           sign * sales_amt AS net, sign * retail_amt AS retail
    FROM {disputed_versions} v
    JOIN {warehouse_master} w ON w.warehouse_code = left(v.warehouse_code, 4)
    WHERE doc_kind = 'sale' AND qty <> 0 AND store_type IS NOT NULL
), book AS (
    SELECT item_color AS sku, sum(qty) AS held, coalesce(sum(amount), 0) AS worth
    FROM {stock_balances} WHERE kind = 'book' AND ap_date = {period} - INTERVAL 1 MONTH
    GROUP BY ALL HAVING held > 0
), differences AS (
    SELECT line_id, {period} AS ap_date, store_code, sku AS item_color, centre AS profit_center,
           sum(units)::BIGINT AS units_sold,
           coalesce(sum(units * {share(worth, 1, held)}), 0)::DECIMAL(18, 6) AS cost_of_sales,
           coalesce(sum(net), 0)::DECIMAL(18, 6) AS sales_net_amt,
           coalesce(sum(retail), 0)::DECIMAL(18, 6) AS sales_retail_amt
    FROM sold LEFT JOIN book USING (sku) GROUP BY line_id, store_code, sku, centre
)
FROM differences
WHERE units_sold <> 0 OR cost_of_sales <> 0 OR sales_net_amt <> 0 OR sales_retail_amt <> 0
