"""The corpus operators with production settings, as functions of a session and a data folder.

A ``*_SQL`` constant states, in DuckDB's SQL, the result of the query that it is named after.
"""
