SELECT * FROM {run_month}
