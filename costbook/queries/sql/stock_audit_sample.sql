WITH laid_out AS (
    SELECT store_code, item_color, qty, amount,
           sum(amount) OVER (PARTITION BY store_code ORDER BY item_color) AS reach,
           sum(amount) OVER (PARTITION BY store_code) AS store_amount
    FROM {close_store_inventory}
    WHERE amount > 0
)
SELECT store_code, item_color, qty, amount, store_amount, count(*)::INT AS hits
FROM (SELECT *, unnest(range(1, 26)) AS k FROM laid_out)
WHERE (2 * k - 1) * store_amount > (reach - amount) * 50
  AND (2 * k - 1) * store_amount <= reach * 50
GROUP BY ALL
