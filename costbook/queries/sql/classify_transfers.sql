SELECT ap_date, left(l.warehouse_code, 4) AS from_store, left(recipient_warehouse, 4) AS to_store,
       CASE WHEN s.store_type = 'DefectiveStore' OR r.store_type = 'DefectiveStore' THEN 'Defective'
            WHEN s.store_type = 'ImperfectionStore' OR r.store_type = 'ImperfectionStore'
            THEN 'Imperfection'
            WHEN r.store_type IS NULL THEN 'inventoryLosses'
            WHEN s.store_type IS NULL THEN 'inventoryProfit'
            ELSE 'SENT TRANSFER' END AS transfer_class,
       count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS qty
FROM {document_lines} l
LEFT JOIN {warehouse_master} s ON s.warehouse_code = left(l.warehouse_code, 4)
LEFT JOIN {warehouse_master} r ON r.warehouse_code = left(recipient_warehouse, 4)
WHERE doc_kind = 'transfer' AND reason IS NULL AND ap_date IS NOT NULL
GROUP BY ALL
