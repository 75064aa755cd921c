WITH opening AS (
    SELECT store_type, item_color, sum(qty) AS units, coalesce(sum(amount_lc), 0) AS worth
    FROM {assemble_ledger}
    WHERE change_class = 'Beginning'
    GROUP BY ALL
), pools AS (
    SELECT *, if(units > 0, {share(worth, 1, units)}, NULL) AS opening_cost
    FROM {run_month} LEFT JOIN opening USING (store_type, item_color)
), findings AS (
    SELECT *, 'negative_stock' AS problem FROM pools WHERE qty < 0
    UNION ALL SELECT *, 'negative_cost' FROM pools WHERE unit_cost < 0
    UNION ALL SELECT *, 'zero_cost' FROM pools WHERE qty > 0 AND unit_cost = 0
    UNION ALL SELECT *, 'value_without_stock' FROM pools WHERE qty = 0 AND abs(amount) >= 0.01
    UNION ALL SELECT *, 'cost_jump' FROM pools
              WHERE opening_cost > 0
                AND abs(unit_cost - opening_cost) > opening_cost::DECIMAL(30, 6) * 0.25
)
SELECT store_type, item_color, problem, qty, amount, unit_cost, opening_cost FROM findings
