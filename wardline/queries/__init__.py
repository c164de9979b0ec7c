"""Predefined queries: each takes a SparkSession and a folder of tables and returns a DataFrame.

Queries run the operators and jobs with the dates in ``settings``. Jobs write to a new folder under
``spark.checkpoint.dir``. The ``*_sql`` modules provide independent reference implementations in
DuckDB SQL.
"""
