-- Per lot of the register, what earlier periods received and absorbed.
SELECT r.lot_no,
       coalesce(sum(e.ttl_qty), 0)::BIGINT AS ttl_stock_qty,
       coalesce(sum(e.ttl_amt), 0)::DECIMAL(18, 6) AS ttl_stock_amt,
       coalesce(sum(e.ttl_tariff_amt), 0)::DECIMAL(18, 6) AS ttl_stock_tariff_amt,
       coalesce(sum(e.ttl_freight_amt), 0)::DECIMAL(18, 6) AS ttl_stock_freight_amt
FROM {register_lots} r
LEFT JOIN (SELECT lot_no, unnest(lot_receipts, recursive := true) FROM {import_lots}) e
    ON e.lot_no = r.lot_no AND e.ap_date < {period}
GROUP BY r.lot_no
