"""Built-in queries: each takes a session and a directory of traffic tables and returns a DataFrame.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To choose the output
path, call the job in :mod:`flowsieve.plans` or :mod:`flowsieve.streaming` directly. The modules
ending in ``_sql`` hold independent DuckDB SQL reference queries used to validate the results.
"""
