SELECT 'sale' AS doc_kind, sales_date AS doc_date, store_code AS warehouse_code,
       item_code || color_code AS item_color, quantity AS qty,
       count(*) AS copies, count(DISTINCT ap_date) AS period_count
FROM {store_sales}
GROUP BY sales_date, sales_type, store_code, item_code, color_code, quantity, sales_amt,
         retail_amt, profit_center, remark
HAVING count(*) > 1
UNION ALL
SELECT 'receipt', doc_date, location_code, item_code || color_code, qty,
       count(*), count(DISTINCT ap_date)
FROM {goods_receipts}
GROUP BY doc_date, location_code, item_code, color_code, qty, unit_price, currency,
         asn_invoice_no, lot_no
HAVING count(*) > 1
UNION ALL
SELECT kind, doc_date, document_warehouse, item_code || color_code, qty,
       count(*), count(DISTINCT ap_date)
FROM {stock_movements}
GROUP BY kind, doc_date, move_type, document_warehouse, recipient_warehouse, item_code,
         color_code, qty, profit_center, remark
HAVING count(*) > 1
UNION ALL
SELECT kind, doc_date, store_code, item_color, qty, count(*), count(DISTINCT ap_date)
FROM {stock_adjustments}
GROUP BY kind, doc_date, store_code, item_color, qty, amount, profit_center,
         vendor_account_number, remark
HAVING count(*) > 1
