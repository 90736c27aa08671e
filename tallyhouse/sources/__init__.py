"""Sales ingestion from a relational database, CSV files and landed API responses."""
