WITH placed AS (
    SELECT *, {rolled(doc_date)} AS booked FROM {document_lines}
), events AS (
    SELECT *, 1 AS step, 'loaded' AS event FROM placed
    UNION ALL
    SELECT *, 2, 'rebooked' FROM placed WHERE booked IS DISTINCT FROM ap_date
    UNION ALL
    SELECT *, 2 + (booked IS DISTINCT FROM ap_date)::INT, 'posted' FROM placed
    WHERE booked = {period} AND reason IS NULL AND allocated_flg IS DISTINCT FROM 1
)
SELECT step, event, if(event = 'loaded', e.ap_date, booked) AS ap_date,
       if(event = 'rebooked', e.ap_date, NULL) AS from_ap_date,
       doc_kind, doc_date, warehouse_code, item_color, qty
FROM events e
