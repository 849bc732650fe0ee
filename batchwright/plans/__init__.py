"""Job definitions. Each job takes a SparkSession and a source and returns a DataFrame.

`source` is a directory of Parquet tables or a `Tables` instance. Jobs that write files accept an
`output` keyword argument, which defaults to a new directory under `spark.checkpoint.dir`. Jobs
that can be expressed in plain SQL have a DuckDB query of the same name alongside them, built on
`terms.sql`.
"""
