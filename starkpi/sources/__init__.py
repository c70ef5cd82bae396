"""Table readers and writers for Parquet, CSV, the Spark catalog and relational databases."""
