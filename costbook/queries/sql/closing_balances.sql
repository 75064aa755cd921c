-- The stock balances that the next month opens from.
SELECT * FROM {stock_balances} WHERE kind = 'count'
UNION ALL BY NAME
SELECT 'book' AS kind, ap_date, store_code, item_color, qty, amount FROM {close_store_inventory}
