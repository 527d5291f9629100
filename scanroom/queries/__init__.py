"""Jobs and analyses as functions that take a SparkSession and extract path and return a DataFrame.

These are the simplest entry points to the library, from a notebook or through `scanroom query`.
They use the default settings. A query backed by a job runs the full job and publishes to a new
directory under `spark.checkpoint.dir`. For scheduled jobs, use `scanroom.plans` instead.

The `sql` directory has DuckDB equivalents of most queries, which the tests use as a reference.
"""
