SELECT ap_date, sales_type AS posting_type, 'Decrease' AS change_class, max(doc_date) AS doc_date,
       left(warehouse_code, 4) AS store_code, item_color, -sum(qty)::BIGINT AS qty,
       {currency} AS currency, 1::DECIMAL(18, 6) AS exchange_rate,
       warehouse_code, item_code, color_code,
       sum(amount)::DECIMAL(18, 6) AS sales_net_amt,
       sum(retail_amt)::DECIMAL(18, 6) AS sales_retail_amt,
       max(profit_center) AS profit_center, max(remark) AS credit_note
FROM {document_lines}
WHERE doc_kind = 'sale' AND reason IS NULL
  AND ap_date IS NOT NULL AND warehouse_code IS NOT NULL AND qty <> 0
GROUP BY ap_date, sales_type, warehouse_code, item_code, color_code, item_color
