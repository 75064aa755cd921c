WITH held AS (
    SELECT item_color, sum(qty)::BIGINT AS qty, sum(amount)::DECIMAL(18, 6) AS amount
    FROM {run_month}
    GROUP BY item_color
), days AS (
    SELECT item_color, source <> 'opening' AS received, coalesce(qty, 0) = 0 AS value_only,
           least(greatest(coalesce(doc_date::DATE, ap_date), ap_date), last_day(ap_date)) AS arrival,
           coalesce(sum(qty), 0) AS units, coalesce(sum(amount_lc), 0) AS own_worth
    FROM {costed_postings}
    WHERE change_class <> 'Decrease'
    GROUP BY ALL
), bearers AS (
    SELECT *, (SELECT coalesce(sum(own_worth), 0) FROM days d
               WHERE d.item_color = days.item_color AND d.units = 0) AS loose,
           if(received = max(received) OVER (PARTITION BY item_color), units, 0) AS bearing,
           sum(units) OVER (PARTITION BY item_color, received) AS alike
    FROM days
    WHERE units > 0
), layers AS (
    SELECT *, own_worth + {share(loose, bearing, alike)} AS worth FROM bearers
), taken AS (
    SELECT *,
           sum(units) OVER (PARTITION BY item_color ORDER BY received DESC, arrival DESC) AS reach,
           least(reach, qty) - least(reach - units, qty) AS kept
    FROM held LEFT JOIN layers USING (item_color)
    WHERE qty > 0
)
SELECT item_color, qty, amount,
       coalesce(sum({share(worth, kept, units)}), 0)::DECIMAL(18, 6) AS fifo_amount,
       (qty - sum(kept))::BIGINT AS uncovered_qty,
       (fifo_amount - amount)::DECIMAL(18, 6) AS amount_diff
FROM taken
GROUP BY item_color, qty, amount
