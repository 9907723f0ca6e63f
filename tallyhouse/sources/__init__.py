"""Warehouse data sources: Parquet directories, the inventory landing directory and databases."""
