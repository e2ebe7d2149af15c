"""Read feeds from Parquet tables and landed CSV files, and write reports and history."""
