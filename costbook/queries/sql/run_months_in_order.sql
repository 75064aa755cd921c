SELECT * FROM {run_month@first}
UNION ALL SELECT * FROM {run_month@second}
UNION ALL SELECT * FROM {run_month@third}
