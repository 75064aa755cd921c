WITH charged AS (
    SELECT * FROM {run_valuation}
    WHERE change_class = 'Decrease'
      AND store_code IN (SELECT warehouse_code FROM {warehouse_master} WHERE markup_flg = 1)
), bases AS (
    SELECT ap_date, 'Sales' AS markup_type, store_code, item_color, -sum(qty) AS units,
           sum(unit_cost) AS unit_costs, -sum(qty * unit_cost) AS extended
    FROM charged WHERE qty < 0 GROUP BY ALL
    UNION ALL
    SELECT ap_date, 'StockMovement', store_code, item_color, sum(qty),
           sum(unit_cost), sum(qty * unit_cost)
    FROM charged GROUP BY ALL HAVING sum(qty) > 0
)
SELECT ap_date, markup_type, store_code, item_color, units::BIGINT AS markup_qty,
       {share(markup_qty * unit_costs, rate, 1)} AS markup_amount,
       {share(extended, rate, 1)} AS extended_amount
FROM bases LEFT JOIN (FROM {opened_settings} WHERE kind = 'markup') USING (ap_date)
