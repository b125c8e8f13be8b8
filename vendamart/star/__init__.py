"""Build the star schema from the reconciled layer."""
