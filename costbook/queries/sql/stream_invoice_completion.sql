WITH arrivals AS (
    SELECT asn_invoice_no, doc_date,
           sum(qty) OVER (PARTITION BY asn_invoice_no ORDER BY doc_date) AS so_far
    FROM {goods_receipts}
    WHERE doc_date IS NOT NULL
)
SELECT asn_invoice_no, invoiced_qty, received_qty,
       min(doc_date) FILTER (invoiced_qty > 0 AND so_far >= invoiced_qty) AS completed_at
FROM {invoice_receipt_match} LEFT JOIN arrivals USING (asn_invoice_no)
GROUP BY ALL
