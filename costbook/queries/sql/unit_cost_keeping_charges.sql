SELECT store_type, item_color, booked.unit_cost, booked.amount,
       kept.unit_cost AS kept_unit_cost, kept.amount AS kept_amount,
       (coalesce(kept.amount, 0) - coalesce(booked.amount, 0))::DECIMAL(18, 6) AS amount_diff
FROM {run_month} booked FULL JOIN {run_month@keeping_charges} kept USING (store_type, item_color)
