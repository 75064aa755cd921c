SELECT * REPLACE (if(marked, {period}, ap_date) AS ap_date,
                  if(marked, 1, allocated_flg) AS allocated_flg)
FROM (
    SELECT *,
           kind = 'po' AND allocated_flg IS DISTINCT FROM 1 AND EXISTS (
               FROM {prepare_receipts} r WHERE r.ap_date = {period} AND r.lot_no = l.lot_no
           ) AS marked
    FROM (SELECT kind, ap_date, doc_no, customs_no, lot_no, allocated_flg FROM {lot_links}) l
)
