WITH sold AS (
    SELECT store_type, item_color, -sum(qty)::BIGINT AS units_sold,
           coalesce(sum(sales_net_amt), 0) AS revenue
    FROM {costed_postings}
    WHERE source = 'sale'
    GROUP BY ALL
)
SELECT store_type, item_color, qty, amount,
       coalesce({share(amount, impair_ratio, 1)}, 0) AS impair_amt, units_sold,
       {share(revenue, 1, units_sold)} AS selling_price,
       (qty * greatest(selling_price, 0))::DECIMAL(18, 6) AS realisable_amt,
       (amount - impair_amt - realisable_amt)::DECIMAL(18, 6) AS shortfall
FROM {run_month} JOIN sold USING (store_type, item_color)
LEFT JOIN {update_impairment_rules} USING (store_type, brand, fn_season)
WHERE qty > 0 AND units_sold > 0 AND shortfall > 0
