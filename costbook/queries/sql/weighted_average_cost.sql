SELECT *, coalesce({share(basis_amt, 1, basis_qty)}, 0) AS unit_cost
FROM (
    SELECT ap_date, store_type, item_color, max(brand) AS brand,
           coalesce(sum(qty) FILTER (change_class <> 'Decrease'), 0)::BIGINT AS basis_qty,
           coalesce(sum(amount_lc) FILTER (change_class <> 'Decrease'), 0)::DECIMAL(18, 6)
               AS basis_amt
    FROM {assemble_ledger}
    WHERE item_color IS NOT NULL
    GROUP BY ALL
)
