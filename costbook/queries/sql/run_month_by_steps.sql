SELECT * FROM {run_valuation@second}
