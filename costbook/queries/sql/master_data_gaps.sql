WITH stores AS (
    SELECT left(l.warehouse_code, 4) AS code, doc_date, w.warehouse_code IS NOT NULL AS known,
           w.store_type, w.profit_center
    FROM {document_lines} l
    LEFT JOIN {warehouse_master} w ON w.warehouse_code = left(l.warehouse_code, 4)
), skus AS (
    SELECT item_color AS code, doc_date, style_color_code IS NOT NULL AS known, i.*
    FROM {document_lines} LEFT JOIN {item_master} i ON style_color_code = item_color
), findings (problem, bad_code, doc_date) AS (
    SELECT 'unknown_store', code, doc_date FROM stores WHERE NOT known
    UNION ALL SELECT 'no_store_type', code, doc_date FROM stores WHERE known AND store_type IS NULL
    UNION ALL SELECT 'no_profit_center', code, doc_date FROM stores
              WHERE known AND profit_center IS NULL
    UNION ALL SELECT 'unknown_sku', code, doc_date FROM skus WHERE NOT known
    UNION ALL SELECT 'no_brand', code, doc_date FROM skus WHERE known AND brand IS NULL
    UNION ALL SELECT 'no_season', code, doc_date FROM skus WHERE known AND fn_season IS NULL
    UNION ALL SELECT 'no_currency', code, doc_date FROM skus WHERE known AND vendor_currency IS NULL
    UNION ALL SELECT 'no_price', code, doc_date FROM skus WHERE known AND retail_price IS NULL
)
SELECT problem, bad_code, count(*) AS line_count, max(doc_date) AS last_date
FROM findings
GROUP BY ALL
