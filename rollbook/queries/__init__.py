"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A query runs a job from `rollbook.plans` with the default rules and never modifies the data directory. If the job writes
output, such as a modified table, quarantined rows or a model, the query also takes `out_dir`, a new directory for that
output. It defaults to a temporary directory that exists for the lifetime of the application.

The `*_SQL` constant next to a query is its reference implementation in DuckDB SQL, which is not designed to scale. The
tests compare the two results.
"""
