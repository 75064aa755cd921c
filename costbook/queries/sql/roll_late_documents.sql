SELECT * FROM (
    SELECT doc_kind, ap_date, doc_date, warehouse_code, item_color, qty,
           (SELECT min(p.ap_date) FROM {period_settings} p
            WHERE p.kind = 'period' AND p.closed <> 1
              AND p.ap_date >= date_trunc('month', l.doc_date)) AS new_ap_date
    FROM {document_lines} l
    WHERE doc_date IS NOT NULL AND allocated_flg IS DISTINCT FROM 1
)
WHERE new_ap_date IS DISTINCT FROM ap_date
