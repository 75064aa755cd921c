SELECT store_code, item_color, sum(qty)::BIGINT AS qty,
       sum(amount)::DECIMAL(18, 6) AS amount_dc, sum(amount)::DECIMAL(18, 6) AS amount_lc,
       {period} AS ap_date, {period}::TIMESTAMP AS doc_date,
       'Beginning' AS posting_type, 'Beginning' AS change_class,
       {currency} AS currency, 1::DECIMAL(18, 6) AS exchange_rate
FROM {stock_balances}
WHERE kind = 'book' AND ap_date = {period} - INTERVAL 1 MONTH
GROUP BY store_code, item_color
