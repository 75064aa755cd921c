SELECT store_code, store_type,
       coalesce(sum(amount_lc) FILTER (posting_type = 'INVENTORY DISCREPANC'), 0)::DECIMAL(18, 6)
           AS discrepancy_amt,
       coalesce(sum(amount_lc) FILTER (posting_type = 'SPECIAL OUTPUTS'), 0)::DECIMAL(18, 6)
           AS special_output_amt,
       coalesce(sum(amount_lc) FILTER (posting_type = 'InventoryAdjustment'), 0)::DECIMAL(18, 6)
           AS adjustment_amt,
       -coalesce(sum(qty) FILTER (posting_type IN (
           'INVENTORY DISCREPANC', 'SPECIAL OUTPUTS', 'InventoryAdjustment')), 0)::BIGINT
           AS shrinkage_qty,
       -(discrepancy_amt + special_output_amt + adjustment_amt)::DECIMAL(18, 6) AS shrinkage_amt,
       coalesce(sum(sales_net_amt), 0) AS net_sales,
       if(net_sales > 0, shrinkage_amt / net_sales, NULL) AS shrinkage_ratio
FROM {run_valuation}
GROUP BY store_code, store_type
