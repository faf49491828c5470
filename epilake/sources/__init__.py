"""Reading and writing: CSV, Parquet, JDBC, the catalog, and tables that are updated in versions."""
