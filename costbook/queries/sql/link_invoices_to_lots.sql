SELECT i.* REPLACE (if(linked.links > 0, linked.lot_no, i.lot_no) AS lot_no)
FROM {import_invoices} i
LEFT JOIN (
    SELECT kind, doc_no, if(kind = 'freight', customs_no, '') AS customs,
           count(*) AS links, max(lot_no) AS lot_no
    FROM {lot_links}
    WHERE ap_date = {period} AND kind IN ('po', 'tariff', 'freight')
    GROUP BY ALL
) linked
    ON linked.kind = i.kind AND linked.doc_no = i.doc_no
   AND linked.customs = if(i.kind = 'freight', i.customs_no, '')
