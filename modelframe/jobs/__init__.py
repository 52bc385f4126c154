"""Runnable jobs. Each takes ``(spark, data_dir)`` and returns its result as a DataFrame.

Jobs that persist state write it under ``work_dir``. Pass the same directory again to resume
from that state; by default each call gets a new directory in ``spark.checkpoint.dir``. Jobs
that call a model accept it as ``model`` and default to an offline stub.

The ``*_sql`` modules provide equivalent DuckDB SQL queries, used as references in the tests.
"""
