-- The lines of all four document tables, with the reason, if any, for screening each out.
WITH lines AS (
    SELECT 'sale' AS doc_kind, ap_date, sales_date AS doc_date, store_code AS warehouse_code,
           item_code, color_code, item_code || color_code AS item_color, quantity AS qty,
           sales_amt AS amount, retail_amt, sales_type, profit_center, remark, allocated_flg
    FROM {store_sales}
    UNION ALL BY NAME
    SELECT 'receipt' AS doc_kind, ap_date, doc_date, location_code AS warehouse_code,
           item_code, color_code, item_code || color_code AS item_color, qty,
           qty * unit_price AS amount, unit_price, asn_invoice_no, allocated_flg
    FROM {goods_receipts}
    UNION ALL BY NAME
    SELECT kind AS doc_kind, ap_date, doc_date, document_warehouse AS warehouse_code,
           item_code, color_code, item_code || color_code AS item_color, qty,
           move_type, recipient_warehouse, profit_center, remark, allocated_flg
    FROM {stock_movements}
    UNION ALL BY NAME
    SELECT kind AS doc_kind, ap_date, doc_date, store_code AS warehouse_code,
           item_color, qty, amount, allocated_flg
    FROM {stock_adjustments}
)
SELECT lines.*,
       CASE WHEN here.warehouse_code IS NULL
                 AND (doc_kind IN ('receipt', 'special')
                      OR doc_kind = 'transfer' AND there.warehouse_code IS NULL)
            THEN 'unknown_warehouse'
            WHEN regexp_matches(
                translate(item_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                'ZOO|CNBAG|R00|R08|ALT|PKG')
            THEN 'excluded_item' END AS reason
FROM lines
LEFT JOIN {warehouse_master} here ON here.warehouse_code = lines.warehouse_code
LEFT JOIN {warehouse_master} there ON there.warehouse_code = lines.recipient_warehouse
