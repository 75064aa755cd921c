SELECT store_code, item_color, opening_qty, count(*) AS movement_count,
       (opening_qty + sum(qty))::BIGINT AS on_hand, max(stock_day) AS last_day
FROM {stock_changes}
GROUP BY store_code, item_color, opening_qty
