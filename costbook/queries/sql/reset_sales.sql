SELECT * REPLACE (
    if(date_trunc('month', sales_date) = {period}, (FROM {first_open_period}), ap_date) AS ap_date,
    if(ap_date = {period}, NULL, allocated_flg) AS allocated_flg)
FROM {store_sales}
