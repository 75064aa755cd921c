WITH held AS (
    SELECT item_color, sum(qty)::BIGINT AS closing_qty FROM {run_month} GROUP BY ALL
), received AS (
    SELECT item_code || color_code AS item_color, qty, last_day({period}) - doc_date::DATE AS age
    FROM {prepare_receipts}
    WHERE ap_date <= {period} AND qty > 0
)
SELECT item_color, closing_qty,
       least(closing_qty, sum(if(age BETWEEN 0 AND 30, qty, 0)))::BIGINT AS qty_0_30,
       least(closing_qty - qty_0_30, sum(if(age BETWEEN 31 AND 60, qty, 0)))::BIGINT AS qty_31_60,
       least(closing_qty - qty_0_30 - qty_31_60,
             sum(if(age BETWEEN 61 AND 90, qty, 0)))::BIGINT AS qty_61_90,
       closing_qty - qty_0_30 - qty_31_60 - qty_61_90 AS qty_older
FROM held LEFT JOIN received USING (item_color)
WHERE closing_qty > 0
GROUP BY item_color, closing_qty
