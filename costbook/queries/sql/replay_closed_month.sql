WITH booked AS (
    SELECT ap_date, store_code, item_color, coalesce(sum(qty), 0)::BIGINT AS qty,
           coalesce(sum(amount), 0)::DECIMAL(18, 6) AS amount
    FROM {stock_balances} WHERE kind = 'book' AND ap_date = {period@last_closed} GROUP BY ALL
), replayed AS (
    SELECT * REPLACE (coalesce(qty, 0) AS qty, coalesce(amount, 0) AS amount)
    FROM {close_store_inventory@last_closed}
)
SELECT coalesce(b.ap_date, r.ap_date) AS ap_date,
       coalesce(b.store_code, r.store_code) AS store_code,
       coalesce(b.item_color, r.item_color) AS item_color, b.qty AS booked_qty,
       r.qty AS replayed_qty, b.amount AS booked_amt, r.amount AS replayed_amt,
       CASE WHEN r.ap_date IS NULL THEN 'only_booked' WHEN b.ap_date IS NULL THEN 'only_replayed'
            WHEN b.qty <> r.qty THEN 'qty_differs'
            WHEN abs(b.amount - r.amount) >= 0.01 THEN 'amount_differs' ELSE 'agrees' END AS verdict
FROM booked b FULL JOIN replayed r
    ON b.store_code IS NOT DISTINCT FROM r.store_code
    AND b.item_color IS NOT DISTINCT FROM r.item_color
