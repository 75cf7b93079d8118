"""Data I/O: declared schemas, Parquet and CSV files, and stored tables."""
