"""Predefined jobs that apply the operators to the input tables.

Each job takes `(spark, data_dir)` and returns a DataFrame. Jobs that also write tables accept an
`output` directory (see `sources.store`), which defaults to a new directory under
`spark.checkpoint.dir`. Each package's `sql` module holds DuckDB reference queries that the tests
use to verify jobs with exact results.
"""
