SELECT doc_kind, ap_date, doc_date, warehouse_code, item_code, color_code, qty, reason
FROM {document_lines}
WHERE reason IS NOT NULL
