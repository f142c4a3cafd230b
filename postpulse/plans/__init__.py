"""Jobs: each reads a folder of the project's Parquet tables and returns a DataFrame."""
