-- Every posting of the period with its master data and its source, at local stores or not.
WITH postings AS (
    SELECT *, 'receipt' AS source FROM {post_receipts}
    UNION ALL BY NAME SELECT *, 'fx_residual' AS source FROM {post_fx_residual}
    UNION ALL BY NAME
    SELECT *, if(change_class = 'Increase', 'receipt_adjustment', 'inventory_adjustment') AS source
    FROM {post_adjustments}
    UNION ALL BY NAME SELECT *, 'sale' AS source FROM {post_sales}
    UNION ALL BY NAME SELECT *, 'transfer_' || leg AS source FROM {post_transfers}
    UNION ALL BY NAME SELECT *, 'special' AS source FROM {post_special_movements}
    UNION ALL BY NAME SELECT *, 'opening' AS source FROM {post_opening_balances}
)
SELECT ap_date, posting_type, change_class, doc_date, store_code, item_color, qty, currency,
       exchange_rate, amount_dc, amount_lc, lot_no, asn_invoice_no, tariff_amt, freight_amt,
       other_cost_amt, product_cost_amt, inward_cost_amt, sales_net_amt, sales_retail_amt,
       coalesce(p.profit_center, w.profit_center) AS profit_center,
       coalesce(p.vendor_account_number, i.vendor_account_number) AS vendor_account_number,
       credit_note, brand, store_type, transfer_stock_type, fn_season, retail_price, source
FROM postings p
LEFT JOIN {warehouse_master} w ON w.warehouse_code = p.store_code
LEFT JOIN {item_master} i ON i.style_color_code = p.item_color
WHERE ap_date = {period}
