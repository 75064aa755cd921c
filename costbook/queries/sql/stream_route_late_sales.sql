WITH placed AS (
    SELECT *, (SELECT min(p.ap_date) FROM {period_settings} p
               WHERE p.kind = 'period' AND p.closed <> 1
                 AND p.ap_date >= date_trunc('month', s.sales_date)) AS target
    FROM {store_sales} s
)
SELECT CASE WHEN allocated_flg = 1 THEN 'posted'
            WHEN target IS NULL THEN 'quarantined'
            WHEN target = date_trunc('month', sales_date) THEN 'on_time'
            ELSE 'rolled' END AS route,
       if(allocated_flg = 1, ap_date, target) AS ap_date, store_code,
       count(*) AS line_count, coalesce(sum(sales_amt), 0) AS sales_amt
FROM placed
GROUP BY 1, 2, 3
