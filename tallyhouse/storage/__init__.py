"""Write and locate Parquet and CSV datasets on any file system that Spark can access."""
