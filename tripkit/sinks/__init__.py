"""Writers: Parquet and CSV files, the partitioned lake, catalog tables and databases."""
