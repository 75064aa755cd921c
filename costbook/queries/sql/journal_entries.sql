WITH amounts AS (
    SELECT ap_date, profit_center, replace(source, 'fx_residual', 'reversed_charges') AS source,
           'inventory' AS debited,
           CASE WHEN source LIKE 'receipt%' THEN 'goods_received'
                WHEN source LIKE 'transfer%' THEN 'goods_in_transit'
                WHEN source = 'fx_residual' THEN 'import_charges_expense'
                WHEN source = 'sale' THEN 'cost_of_sales'
                ELSE 'stock_gains_and_losses' END AS credited,
           amount_lc AS amount
    FROM {costed_postings}
    WHERE change_class <> 'Beginning'
    UNION ALL
    SELECT ap_date, profit_center,
           if(markup_type = 'Sales', 'markup_on_outflows', 'markup_on_inflows'),
           'store_markup_charged', if(markup_type = 'Sales', 'markup_realised', 'markup_unrealised'),
           markup_amount
    FROM {store_markup} JOIN {warehouse_master} ON warehouse_code = store_code
    UNION ALL
    SELECT ap_date, NULL, 'impairment', 'impairment_expense', 'impairment_allowance',
           closing_amt - opening_amt
    FROM {impairment_roll_forward}
), changes AS (
    SELECT * EXCLUDE (amount), sum(amount) AS change FROM amounts GROUP BY ALL HAVING change <> 0
)
SELECT ap_date, profit_center, source, debited AS account,
       greatest(change, 0) AS debit, greatest(-change, 0) AS credit
FROM changes
UNION ALL
SELECT ap_date, profit_center, source, credited, greatest(-change, 0), greatest(change, 0)
FROM changes
