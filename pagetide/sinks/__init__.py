"""Writers for Parquet tables, gzip dump files, JSON lines and CSV."""
