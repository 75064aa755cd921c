SELECT ap_date, closed, purchase_cost_allocated, writeoff_cost_allocated,
       if(ap_date = {period}, 0, unit_costing_calculated) AS unit_costing_calculated
FROM {period_settings}
WHERE kind = 'period'
