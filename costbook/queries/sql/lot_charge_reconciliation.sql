WITH charges AS (
    SELECT lot_no, unnest(['tariff', 'freight']) AS charge,
           unnest([r.ttl_tariff_amt, r.ttl_freight_amt]) AS registered,
           unnest([ttl_stock_tariff_amt + coalesce(a.ttl_tariff_amt, 0),
                   ttl_stock_freight_amt + coalesce(a.ttl_freight_amt, 0)]) AS absorbed
    FROM {register_lots} r
    JOIN {lot_history} USING (lot_no)
    LEFT JOIN {allocate_lot_charges} a USING (lot_no)
), bills AS (
    SELECT lot_no, kind AS charge, sum(amount) AS billed
    FROM {link_invoices_to_lots}
    WHERE kind = 'freight' OR tax_type = '01'
    GROUP BY ALL
)
SELECT lot_no, charge, coalesce(billed, 0)::DECIMAL(18, 6) AS billed_amt,
       coalesce(registered, 0) AS registered_amt, absorbed::DECIMAL(18, 6) AS absorbed_amt,
       (billed_amt - registered_amt)::DECIMAL(18, 6) AS unregistered_amt,
       (registered_amt - absorbed_amt)::DECIMAL(18, 6) AS unabsorbed_amt
FROM charges LEFT JOIN bills USING (lot_no, charge)
