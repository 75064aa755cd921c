SELECT store_code, item_color, stock_day,
       sum(greatest(qty, 0))::BIGINT AS qty_in, sum(least(qty, 0))::BIGINT AS qty_out,
       (opening_qty + sum(sum(qty)) OVER (
           PARTITION BY store_code, item_color ORDER BY stock_day))::BIGINT AS balance
FROM {stock_changes}
GROUP BY store_code, item_color, stock_day, opening_qty
