SELECT ap_date,
       if(kind = 'receipt_adjustment', 'StockinAdjustment', 'InventoryAdjustment') AS posting_type,
       if(kind = 'receipt_adjustment', 'Increase', 'Decrease') AS change_class,
       doc_date, left(store_code, 4) AS store_code, item_color, coalesce(qty, 0) AS qty,
       {currency} AS currency, 1::DECIMAL(18, 6) AS exchange_rate,
       if(kind = 'receipt_adjustment', amount, coalesce(amount, 0)) AS amount_dc,
       amount_dc AS amount_lc, profit_center, vendor_account_number, remark AS credit_note
FROM {stock_adjustments}
WHERE ap_date IS NOT NULL AND kind IN ('receipt_adjustment', 'inventory_adjustment')
