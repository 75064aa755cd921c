SELECT 'link' AS origin, doc_no, lot_no, ap_date, allocated_flg, marked
FROM {marked_links}
WHERE kind = 'po'
UNION ALL
SELECT 'invoice', doc_no, lot_no, if(marked, {period}, ap_date), if(marked, 1, allocated_flg), marked
FROM (
    SELECT *,
           allocated_flg IS DISTINCT FROM 1 AND EXISTS (
               FROM {prepare_receipts} r WHERE r.ap_date = {period} AND r.asn_invoice_no = i.doc_no
           ) AS marked
    FROM {import_invoices} i
    WHERE kind = 'po'
)
