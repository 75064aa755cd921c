SELECT ap_date, currency, item_code, count(*) AS line_count, coalesce(sum(qty), 0)::BIGINT AS qty,
       coalesce(sum(qty * unit_price), 0)::DECIMAL(18, 6) AS amount_dc
FROM {prepare_receipts} r
WHERE NOT EXISTS (FROM {open_periods} x
                  WHERE x.kind = 'exchange' AND x.ap_date = r.ap_date AND x.rate IS NOT NULL
                    AND x.from_currency = r.currency AND x.to_currency = {currency})
GROUP BY ap_date, currency, item_code
