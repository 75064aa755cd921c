SELECT *, (tariff_amt + freight_amt + other_cost_amt) / nullif(product_cost_amt, 0) AS charge_ratio
FROM (
    SELECT vendor_account_number, currency, coalesce(sum(qty), 0)::BIGINT AS qty,
           coalesce(sum(product_cost_amt), 0) AS product_cost_amt,
           coalesce(sum(tariff_amt), 0) AS tariff_amt,
           coalesce(sum(freight_amt), 0) AS freight_amt,
           coalesce(sum(other_cost_amt), 0) AS other_cost_amt,
           coalesce(sum(amount_lc), 0) AS amount_lc,
           count(DISTINCT lot_no) AS lot_count, count(DISTINCT asn_invoice_no) AS asn_count
    FROM {run_inbound}
    WHERE posting_type = 'Stockin'
    GROUP BY vendor_account_number, currency
)
