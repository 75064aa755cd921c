WITH transfers AS (
    SELECT l.*, w.store_type,
           if(trim(move_type, ' ') <> '', move_type, 'SENT TRANSFER') AS posting_type,
           coalesce(trim(move_type, ' ') = '', false) AS blank_type
    FROM {document_lines} l LEFT JOIN {warehouse_master} w USING (warehouse_code)
    WHERE doc_kind = 'transfer' AND reason IS NULL AND ap_date IS NOT NULL
), legs AS (
    SELECT *, 'in' AS leg, recipient_warehouse AS place, qty AS signed_qty FROM transfers
    UNION ALL
    SELECT *, 'out', warehouse_code, -qty FROM transfers
)
SELECT ap_date, posting_type, 'Decrease' AS change_class, max(doc_date) AS doc_date,
       left(place, 4) AS store_code, item_color, sum(signed_qty)::BIGINT AS qty,
       {currency} AS currency, 1::DECIMAL(18, 6) AS exchange_rate, leg, blank_type,
       place AS warehouse_code, item_code, color_code, max(profit_center) AS profit_center,
       max(remark) AS credit_note, max(store_type) AS transfer_stock_type
FROM legs
WHERE trim(place, ' ') <> ''
GROUP BY ap_date, leg, posting_type, blank_type, place, item_code, color_code, item_color
