"""Load jobs: each takes a warehouse, updates its tables and reports the result."""
