"""Build the reconciled layer from raw exports: deduplicate by key, validate and enrich."""
