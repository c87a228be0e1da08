"""Table sinks for Parquet directories, the Spark catalog, CSV files and SQL databases."""
