WITH invoices AS (
    SELECT asn_invoice_no, exchange_rate AS source_rate,
           max(store_code) AS store_code, max(item_color) AS item_color,
           ({share(sum(amount_dc), exchange_rate, 1)}
               - sum({residual_base}))::DECIMAL(18, 6) AS residual
    FROM {post_receipts}
    WHERE asn_invoice_no IS NOT NULL AND currency <> {currency}
    GROUP BY asn_invoice_no, exchange_rate
)
SELECT {period} AS ap_date, 'StockinAdjustment' AS posting_type, 'Increase' AS change_class,
       {period}::TIMESTAMP AS doc_date, store_code, item_color, NULL::BIGINT AS qty,
       {currency} AS currency, 1::DECIMAL(18, 6) AS exchange_rate, asn_invoice_no, source_rate,
       residual AS amount_dc, residual AS amount_lc,
       'ExchangeRate Adjustment:' || asn_invoice_no AS credit_note
FROM invoices
WHERE residual <> 0
