-- A line that comes posted keeps its first version, and all later ones are refused.
WITH versions AS (
    SELECT *, first(ap_date) OVER line AS stored_period,
           first(allocated_flg) OVER line AS stored_flag,
           (delivery_no = max(delivery_no) OVER (PARTITION BY line_id))::INT
               - (row_number() OVER line = 1)::INT AS sign,
           if(doc_kind LIKE '%adjustment', item_color, item_code || color_code) AS sku
    FROM (SELECT DISTINCT * FROM {document_deliveries})
    WINDOW line AS (PARTITION BY line_id ORDER BY delivery_no)
)
FROM versions v
WHERE stored_flag = 1 AND cancelled IS DISTINCT FROM 1 AND (doc_kind LIKE '%adjustment' OR (
    regexp_matches(
        translate(item_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
        'ZOO|CNBAG|R00|R08|ALT|PKG') IS NOT TRUE
    AND (doc_kind = 'sale' OR EXISTS (
        FROM {warehouse_master} w
        WHERE w.warehouse_code = v.warehouse_code
           OR v.doc_kind = 'transfer' AND w.warehouse_code = v.recipient_warehouse))))
