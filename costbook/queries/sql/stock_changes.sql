-- Every counted movement since the last close, with its store's opening quantity of the SKU.
WITH lines AS (
    SELECT * FROM {document_lines} WHERE reason IS NULL AND ap_date >= {period}
), signed AS (
    SELECT warehouse_code, item_color, doc_date, ap_date,
           CASE WHEN doc_kind IN ('receipt', 'receipt_adjustment', 'inventory_adjustment') THEN qty
                WHEN doc_kind IN ('sale', 'transfer') THEN -qty
                WHEN doc_kind <> 'special' THEN NULL
                WHEN move_type IN ('SPECIAL INPUTS', 'INVENTORY DISCREPANC') THEN qty
                WHEN move_type = 'SPECIAL OUTPUTS' THEN -qty END AS qty
    FROM lines
    UNION ALL
    SELECT recipient_warehouse, item_color, doc_date, ap_date, qty
    FROM lines WHERE doc_kind = 'transfer'
)
SELECT w.warehouse_code AS store_code, s.item_color,
       coalesce(s.doc_date::DATE, s.ap_date) AS stock_day, s.qty, coalesce(o.qty, 0) AS opening_qty
FROM signed s
JOIN {warehouse_master} w ON w.warehouse_code = left(s.warehouse_code, 4)
LEFT JOIN {post_opening_balances} o
    ON o.store_code = w.warehouse_code AND o.item_color = s.item_color
WHERE s.item_color IS NOT NULL AND s.qty <> 0 AND w.store_type IS NOT NULL
