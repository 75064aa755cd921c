WITH invoices AS (
    SELECT kind, doc_no, if(kind = 'freight', customs_no, '') AS customs, count(*) AS line_count,
           sum(if(kind = 'po', qty * unit_price, amount)) AS billed
    FROM {import_invoices} GROUP BY ALL
), links AS (
    SELECT kind, doc_no, if(kind = 'freight', customs_no, '') AS customs,
           count(DISTINCT lot_no) AS lots
    FROM {lot_links} GROUP BY ALL
)
SELECT kind, doc_no, if(kind = 'freight', customs, NULL) AS customs_no,
       CASE WHEN line_count IS NULL THEN 'no_invoice'
            WHEN coalesce(lots, 0) = 0 THEN 'unlinked'
            WHEN lots > 1 THEN 'several_lots' END AS problem,
       coalesce(line_count, 0) AS invoice_lines, coalesce(billed, 0)::DECIMAL(18, 6) AS amount,
       coalesce(lots, 0) AS lot_count
FROM invoices FULL JOIN links USING (kind, doc_no, customs)
WHERE kind IN ('po', 'tariff', 'freight') AND doc_no IS NOT NULL AND customs IS NOT NULL
  AND problem IS NOT NULL
