SELECT * EXCLUDE (lot_receipts), false AS is_new FROM {import_lots}
UNION ALL BY NAME
SELECT lot_no, {period} AS ap_date,
       (sum(qty) FILTER (kind = 'po'))::BIGINT AS ttl_qty,
       (sum(qty * unit_price) FILTER (kind = 'po'))::DECIMAL(18, 6) AS ttl_amt,
       (sum(amount) FILTER (kind = 'tariff' AND tax_type = '01'))::DECIMAL(18, 6) AS ttl_tariff_amt,
       (sum(amount) FILTER (kind = 'freight'))::DECIMAL(18, 6) AS ttl_freight_amt,
       true AS is_new
FROM {link_invoices_to_lots}
WHERE lot_no IS NOT NULL AND lot_no NOT IN (SELECT lot_no FROM {import_lots})
GROUP BY lot_no
HAVING bool_or(kind = 'po')
