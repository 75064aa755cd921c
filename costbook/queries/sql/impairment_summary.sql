SELECT base.*,
       CASE impair_type WHEN 1 THEN ttl_cost WHEN 2 THEN {share(ttl_cost, impair_ratio, 1)}
            ELSE 0 END AS ttl_impair_amt
FROM {impairment_base} base
LEFT JOIN {update_impairment_rules} USING (store_type, brand, fn_season)
