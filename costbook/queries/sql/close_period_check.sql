SELECT p.ap_date, p.closed,
       count(*) FILTER (doc_kind = 'sale') AS open_sales,
       count(*) FILTER (doc_kind = 'receipt') AS open_receipts,
       count(*) FILTER (doc_kind = 'transfer') AS open_transfers,
       count(*) FILTER (doc_kind = 'receipt_adjustment') AS open_receipt_adjustments,
       count(*) FILTER (doc_kind = 'inventory_adjustment') AS open_inventory_adjustments,
       open_sales + open_receipts + open_transfers + open_receipt_adjustments
           + open_inventory_adjustments = 0 AS can_close
FROM {period_settings} p
LEFT JOIN (FROM {document_lines} WHERE reason IS NULL AND allocated_flg IS DISTINCT FROM 1) l
    ON l.ap_date = p.ap_date
WHERE p.kind = 'period'
GROUP BY p.ap_date, p.closed
