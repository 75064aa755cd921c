SELECT ap_date, move_type AS posting_type, 'Decrease' AS change_class, max(doc_date) AS doc_date,
       left(warehouse_code, 4) AS store_code, item_color,
       if(move_type = 'SPECIAL OUTPUTS', -sum(qty), sum(qty))::BIGINT AS qty,
       {currency} AS currency, 1::DECIMAL(18, 6) AS exchange_rate,
       warehouse_code, item_code, color_code, max(store_type) AS transfer_stock_type
FROM {document_lines} JOIN {warehouse_master} USING (warehouse_code)
WHERE doc_kind = 'special' AND reason IS NULL AND ap_date IS NOT NULL
  AND trim(warehouse_code, ' ') <> ''
  AND move_type IN ('SPECIAL INPUTS', 'SPECIAL OUTPUTS', 'INVENTORY DISCREPANC')
GROUP BY ap_date, move_type, warehouse_code, item_code, color_code, item_color
