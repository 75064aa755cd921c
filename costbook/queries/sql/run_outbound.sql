SELECT ap_date, posting_type, change_class, doc_date, store_code, item_color, qty, currency,
       exchange_rate, sales_net_amt, sales_retail_amt, profit_center, vendor_account_number,
       credit_note, brand, store_type, transfer_stock_type
FROM {all_postings}
WHERE source IN ('sale', 'transfer_in', 'transfer_out', 'special')
