"""Writers for the Parquet warehouse, relational databases and text exports."""
