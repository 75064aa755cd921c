WITH lacking AS (
    SELECT *, right(fn_season, 2) IN ('RE', 'SP', 'SU', 'FA', 'FW', 'SS') AS dated
    FROM (SELECT ap_date, store_type, brand, fn_season FROM {impairment_base}
          EXCEPT SELECT ap_date, store_type, brand, fn_season FROM {carry_impairment_rules})
), rules AS (
    SELECT *, false AS seeded FROM {carry_impairment_rules}
    UNION ALL
    SELECT * EXCLUDE (dated),
           CASE WHEN NOT dated THEN 0
                WHEN fn_season GLOB '[0-9][0-9]*' THEN 2000 + left(fn_season, 2)::INT END,
           CASE WHEN brand = 'GWP' OR store_type = 'DefectiveStore' THEN 1
                WHEN dated THEN 2 ELSE 3 END,
           3, true
    FROM lacking
)
SELECT * EXCLUDE (seeded),
       CASE WHEN impair_type = 1 THEN 1
            WHEN impair_type = 2 AND season_year < year(ap_date) - impair_year THEN 1
            WHEN impair_type = 2 AND season_year = year(ap_date) - impair_year
            THEN {share(month(ap_date), 1, 12)}
            ELSE 0 END AS impair_ratio,
       seeded
FROM rules
