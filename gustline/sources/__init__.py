"""Data sources and sinks: CSV files, rule files and Parquet tables."""
