SELECT doc_kind, ap_date, doc_date, warehouse_code, item_color, qty, allocated_flg
FROM {document_lines@after_reset}
WHERE doc_kind IN ('receipt', 'receipt_adjustment')
