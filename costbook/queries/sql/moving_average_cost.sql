WITH RECURSIVE days AS (
    SELECT store_type, item_color,
           least(greatest(coalesce(doc_date::DATE, {period}), {period}), last_day({period}))
               AS cost_day,
           coalesce(sum(qty) FILTER (change_class <> 'Decrease'), 0)::BIGINT AS in_qty,
           coalesce(sum(amount_lc) FILTER (change_class <> 'Decrease'), 0)::DECIMAL(18, 6) AS in_amt,
           coalesce(sum(qty) FILTER (change_class = 'Decrease'), 0)::BIGINT AS other_qty
    FROM {assemble_ledger}
    WHERE item_color IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY store_type, item_color ORDER BY cost_day) AS n
    FROM days
), walk (store_type, item_color, n, on_hand, held, moving_cost) AS (
    SELECT DISTINCT store_type, item_color, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::DECIMAL(18, 6)
    FROM days
    UNION ALL
    SELECT d.store_type, d.item_color, d.n, on_hand + in_qty + other_qty,
           greatest(on_hand + in_qty + other_qty, 0),
           if(held + in_qty > 0, {share(held * moving_cost + in_amt, 1, held + in_qty)}, moving_cost)
    FROM walk w
    JOIN numbered d ON d.store_type = w.store_type AND d.item_color = w.item_color AND d.n = w.n + 1
)
SELECT store_type, item_color, cost_day, in_qty, in_amt, other_qty, on_hand, moving_cost
FROM numbered JOIN walk USING (store_type, item_color, n)
