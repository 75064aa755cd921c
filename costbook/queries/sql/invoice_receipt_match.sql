SELECT asn_invoice_no,
       coalesce(i.qty, 0)::BIGINT AS invoiced_qty, coalesce(r.qty, 0)::BIGINT AS received_qty,
       coalesce(i.amt, 0)::DECIMAL(18, 6) AS invoiced_amt,
       coalesce(r.amt, 0)::DECIMAL(18, 6) AS received_amt, last_receipt,
       CASE WHEN i.asn_invoice_no IS NULL THEN 'not_invoiced'
            WHEN r.asn_invoice_no IS NULL THEN 'not_received'
            WHEN received_qty < invoiced_qty THEN 'short'
            WHEN received_qty > invoiced_qty THEN 'excess'
            WHEN received_amt <> invoiced_amt THEN 'price_differs'
            ELSE 'matched' END AS match_status
FROM (
    SELECT doc_no AS asn_invoice_no, sum(qty) AS qty, sum(qty * unit_price) AS amt
    FROM {import_invoices} WHERE kind = 'po' AND doc_no IS NOT NULL GROUP BY doc_no
) i FULL JOIN (
    SELECT asn_invoice_no, sum(qty) AS qty, sum(qty * unit_price) AS amt,
           max(doc_date) AS last_receipt
    FROM {goods_receipts} WHERE asn_invoice_no IS NOT NULL GROUP BY asn_invoice_no
) r USING (asn_invoice_no)
