SELECT doc_kind, ap_date, ap_date IS NULL AS quarantined, count(*) AS line_count,
       count(*) - count(doc_date) AS undated_lines,
       coalesce(sum(qty), 0)::BIGINT AS qty, coalesce(sum(amount), 0) AS amount
FROM {document_lines}
GROUP BY doc_kind, ap_date
