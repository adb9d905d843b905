"""Data I/O: declared schemas, Parquet, CSV, JDBC and published output tables."""
