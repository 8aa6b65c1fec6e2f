"""Predefined queries that run each job and report on a data directory, called as ``query(spark, data_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``; to choose the output
paths, call the job in :mod:`clickmill.plans` directly. Where possible, each query is followed by
equivalent DuckDB SQL. The library never executes that SQL: it is the reference implementation
that the tests compare the Spark results against.
"""
