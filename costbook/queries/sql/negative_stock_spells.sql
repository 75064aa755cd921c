WITH balances AS (
    SELECT store_code, item_color, stock_day, balance FROM {daily_stock_card}
    UNION ALL
    SELECT store_code, item_color, NULL, qty
    FROM {post_opening_balances} JOIN {warehouse_master} ON warehouse_code = store_code
    WHERE store_type IS NOT NULL AND item_color IS NOT NULL
), short_days AS (
    SELECT *, (SELECT min(stock_day) FROM {daily_stock_card} later
               WHERE later.store_code = card.store_code AND later.item_color = card.item_color
                 AND later.stock_day > coalesce(card.stock_day, DATE '-infinity')
                 AND later.balance >= 0) AS recovered_on
    FROM balances card
    WHERE balance < 0
)
SELECT store_code, item_color,
       least(min(stock_day), recovered_on, if(count(stock_day) < count(*), {period} - 1, NULL))
           AS first_day,
       recovered_on, min(balance) AS lowest_balance, count(stock_day) < count(*) AS brought_forward
FROM short_days
GROUP BY store_code, item_color, recovered_on
