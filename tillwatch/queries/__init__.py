"""Predefined queries over a data directory, each a function of `(spark, data_dir)`.

Queries that write tables, models or reports use a new directory under `spark.checkpoint.dir`.
To choose the directories, call the jobs in `tillwatch.plans`. Each `_sql` module computes the
same results as its Spark counterpart in DuckDB SQL, as an independent check.
"""
