SELECT * EXCLUDE (sales_net_amt, sales_retail_amt, transfer_stock_type, fn_season, retail_price,
                  source)
FROM {all_postings}
WHERE change_class = 'Increase'
