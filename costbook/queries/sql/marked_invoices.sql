-- The invoices as the month leaves them: linked, and marked where their goods arrived.
SELECT * EXCLUDE (marked) REPLACE (if(marked, {period}, ap_date) AS ap_date,
                                   if(marked, 1, allocated_flg) AS allocated_flg)
FROM (
    SELECT *,
           kind = 'po' AND allocated_flg IS DISTINCT FROM 1 AND EXISTS (
               FROM {prepare_receipts} r WHERE r.ap_date = {period} AND r.asn_invoice_no = i.doc_no
           ) AS marked
    FROM {link_invoices_to_lots} i
)
