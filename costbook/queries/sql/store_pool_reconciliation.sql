SELECT store_type, item_color, amount AS pool_amount,
       coalesce(in_stores, 0)::DECIMAL(18, 6) AS store_amount,
       (pool_amount - store_amount)::DECIMAL(18, 6) AS gap,
       coalesce(adjusted, 0)::DECIMAL(18, 6) AS adjustment_amt,
       (gap - adjustment_amt)::DECIMAL(18, 6) AS other_gap
FROM {run_month}
LEFT JOIN (SELECT store_type, item_color, sum(amount) AS in_stores
           FROM {close_store_inventory} GROUP BY ALL) USING (store_type, item_color)
LEFT JOIN (SELECT store_type, item_color, sum(amount_lc) AS adjusted
           FROM {run_valuation} WHERE posting_type = 'InventoryAdjustment'
           GROUP BY ALL) USING (store_type, item_color)
WHERE abs(gap) >= 0.01
