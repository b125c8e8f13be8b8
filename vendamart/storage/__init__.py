"""Tables with declared schemas, stored as Parquet directories on any Spark-accessible file system."""
