"""Built-in queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write data take an optional `output` directory, which defaults to a new one under `spark.checkpoint.dir`.
"""
