"""Entry points for all jobs and analyses, called as ``query(spark, data_dir)`` on an input folder.

Queries that write data use a new folder under ``spark.checkpoint.dir`` and return the output read
back from it. The ``*_SQL`` constant next to a query is an independent reference implementation in
DuckDB SQL, and the tests assert that both produce the same result.
"""
