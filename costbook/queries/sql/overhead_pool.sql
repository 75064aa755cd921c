SELECT ap_date, fee_amt, received_qty, received_value
FROM (
    SELECT ap_date, sum(amount)::DECIMAL(18, 6) AS fee_amt
    FROM {import_invoices}
    WHERE kind = 'other' AND ap_date IS NOT NULL
    GROUP BY ap_date
) FULL JOIN (
    SELECT ap_date, sum(qty)::BIGINT AS received_qty,
           trunc(sum(qty * unit_price))::BIGINT AS received_value
    FROM {prepare_receipts}
    GROUP BY ap_date
) USING (ap_date)
