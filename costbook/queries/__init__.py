"""Entry points for all jobs and reports: each `function(spark, data_dir)` returns a DataFrame.

`data_dir` contains the input tables as `<name>.parquet`. Single-month queries take a `config`, and
queries that write output take a `books_dir`. See `costbook.queries.defaults` for the defaults used
when these are omitted.
"""
