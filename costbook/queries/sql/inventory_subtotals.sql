SELECT (4 - bit_count(grouping(store_type, store_code, brand, fn_season)))::INT AS depth,
       store_type, store_code, brand, fn_season, coalesce(sum(qty), 0)::BIGINT AS qty,
       coalesce(sum(amount), 0) AS amount, coalesce(sum(qty * retail_price), 0) AS retail_amt,
       count(DISTINCT item_color) FILTER (qty > 0) AS sku_count
FROM {close_store_inventory}
GROUP BY ROLLUP (store_type, store_code, brand, fn_season)
