WITH deliveries AS (
    SELECT lot_no, asn_invoice_no, currency, location_code, item_code, color_code, ap_date,
           max(doc_date) AS doc_date, sum(qty)::BIGINT AS qty,
           sum(qty * unit_price)::DECIMAL(18, 6) AS amount_dc
    FROM {prepare_receipts}
    WHERE ap_date = {period}
    GROUP BY ALL
), charged AS (
    SELECT d.ap_date, 'Stockin' AS posting_type, 'Increase' AS change_class, doc_date,
           left(location_code, 4) AS store_code, item_code || color_code AS item_color, qty,
           currency, x.rate AS exchange_rate, location_code, item_code, color_code, d.lot_no,
           asn_invoice_no, amount_dc,
           {share(ttl_tariff_amt, amount_dc, ttl_amt)} AS tariff_amt,
           {share(ttl_freight_amt, qty, ttl_qty)} AS freight_amt,
           if({currency} = 'HKD',
              {share(fee_amt, amount_dc, received_value)},
              {share(fee_amt, qty, received_qty)}) AS other_cost_amt,
           coalesce({share(amount_dc, x.rate, 1)}, 0) AS product_cost_amt
    FROM deliveries d
    LEFT JOIN (FROM {opened_settings} WHERE kind = 'exchange' AND to_currency = {currency}) x
        ON x.ap_date = d.ap_date AND x.from_currency = d.currency
    LEFT JOIN {allocate_lot_charges} lot ON lot.lot_no = d.lot_no
    LEFT JOIN {overhead_pool} o ON o.ap_date = d.ap_date
)
SELECT *,
       (coalesce(tariff_amt, 0) + coalesce(freight_amt, 0)
           + coalesce(other_cost_amt, 0))::DECIMAL(18, 6) AS inward_cost_amt,
       (product_cost_amt + inward_cost_amt)::DECIMAL(18, 6) AS amount_lc
FROM charged
