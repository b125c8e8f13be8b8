"""A marketplace data warehouse on PySpark: raw exports, a reconciled layer and a star schema."""
