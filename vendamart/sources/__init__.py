"""Readers for the marketplace exports, in Parquet or CSV."""
