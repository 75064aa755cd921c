SELECT doc_kind, left(warehouse_code, 4) AS store_code,
       date_trunc('month', doc_date)::DATE AS doc_month, ap_date,
       date_diff('month', doc_date::DATE, ap_date)::INT AS months_late,
       count(*) AS line_count, coalesce(sum(abs(qty)), 0)::BIGINT AS units
FROM {document_lines}
WHERE ap_date IS NULL OR doc_date IS NULL OR ap_date <> date_trunc('month', doc_date)
GROUP BY ALL
