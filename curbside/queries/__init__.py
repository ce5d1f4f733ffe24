"""Predefined queries, by topic. Each takes a session and a directory of input tables and returns a DataFrame.

Queries that run a job write to a new directory under `spark.checkpoint.dir` and return the job's output.
The `.sql` file of the same name next to a query is an independent reference implementation in DuckDB SQL.
"""
