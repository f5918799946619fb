"""Reading tables: Parquet folders, JDBC, key ranges, bound parameters, synthetic rows."""
