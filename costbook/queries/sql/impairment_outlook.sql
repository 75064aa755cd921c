WITH months AS (
    SELECT *, (s.ap_date + to_months(unnest(range(1, 13))))::DATE AS outlook_date
    FROM {impairment_summary} s
    LEFT JOIN (SELECT * EXCLUDE (ap_date, impair_ratio) FROM {update_impairment_rules})
        USING (store_type, brand, fn_season)
), ratios AS (
    SELECT *,
           CASE WHEN impair_type = 1 THEN 1
                WHEN impair_type = 2 AND season_year < year(outlook_date) - impair_year THEN 1
                WHEN impair_type = 2 AND season_year = year(outlook_date) - impair_year
                THEN {share(month(outlook_date), 1, 12)}
                ELSE 0 END AS impair_ratio
    FROM months
), amounts AS (
    SELECT *, {share(ttl_cost, impair_ratio, 1)} AS impair_amt FROM ratios
)
SELECT outlook_date, store_type, brand, fn_season, ttl_cost, impair_ratio, impair_amt,
       (impair_amt - coalesce(
           lag(impair_amt) OVER (PARTITION BY store_type, brand, fn_season ORDER BY outlook_date),
           ttl_impair_amt))::DECIMAL(18, 6) AS monthly_charge
FROM amounts
