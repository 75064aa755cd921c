SELECT ap_date, store_type, brand, fn_season,
       coalesce(sum(amount_lc) FILTER (source = 'opening'), 0) AS opening_amt,
       coalesce(sum(amount_lc), 0) AS closing_amt,
       -coalesce(sum(amount_lc) FILTER (source = 'sale'), 0) AS cost_of_sales,
       if(opening_amt + closing_amt > 0, cost_of_sales / ((opening_amt + closing_amt) / 2), NULL)
           AS turnover,
       if(cost_of_sales > 0, closing_amt / cost_of_sales * day(last_day(ap_date)), NULL)
           AS days_of_stock
FROM {costed_postings}
WHERE item_color IS NOT NULL
GROUP BY ap_date, store_type, brand, fn_season
