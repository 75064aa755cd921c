-- Lines are screened and flagged as they were given, and only then tidied.
WITH lines AS (
    SELECT 'sale' AS doc_kind, sales_date AS doc_date, store_code AS warehouse_code,
           item_code || color_code AS item_color, quantity AS qty, * EXCLUDE (was)
    FROM {tidied_lines@store_sales}
    UNION ALL BY NAME
    SELECT 'receipt' AS doc_kind, location_code AS warehouse_code,
           item_code || color_code AS item_color, [was.location_code] AS ends, * EXCLUDE (was)
    FROM {tidied_lines@goods_receipts}
    UNION ALL BY NAME
    SELECT kind AS doc_kind, document_warehouse AS warehouse_code,
           item_code || color_code AS item_color,
           [was.document_warehouse, if(kind = 'transfer', was.recipient_warehouse, NULL)] AS ends,
           * EXCLUDE (was)
    FROM {tidied_lines@stock_movements}
    UNION ALL BY NAME
    SELECT kind AS doc_kind, store_code AS warehouse_code, * EXCLUDE (was)
    FROM {tidied_lines@stock_adjustments}
)
SELECT doc_kind, ap_date, doc_date, warehouse_code, recipient_warehouse, item_color, qty,
       update_time,
       if(ap_date = {period}
          AND (ends IS NULL
               OR list_has_any(ends, (SELECT list(warehouse_code) FROM {warehouse_master})))
          AND regexp_matches(
              translate(item_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
              'ZOO|CNBAG|R00|R08|ALT|PKG') IS NOT TRUE,
          1, allocated_flg) AS allocated_flg,
       corrected
FROM lines
