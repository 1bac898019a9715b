"""Flight analysis jobs. Each takes `(spark, source)` and returns a DataFrame.

`source` is a directory containing the Parquet tables described in `inputs`. Jobs that read raw
lines also accept a directory of text files. Jobs that write data take an `output` path, which
defaults to a new directory under `spark.checkpoint.dir`.

Each `x_sql` module holds the DuckDB reference queries that the tests compare module `x` against.
"""
