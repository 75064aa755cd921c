SELECT * EXCLUDE (whole),
       CASE WHEN cumulative_amt - amount < whole * 0.80 THEN 'A'
            WHEN cumulative_amt - amount < whole * 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT store_type, item_color, amount, row_number() OVER ranking AS value_rank,
           sum(amount) OVER ranking AS cumulative_amt,
           sum(amount) OVER (PARTITION BY store_type) AS whole
    FROM {run_month}
    WHERE amount > 0
    WINDOW ranking AS (PARTITION BY store_type ORDER BY amount DESC, item_color)
)
