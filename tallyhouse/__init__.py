"""A retail data warehouse on Spark: raw ingestion, sales and inventory facts, customer history and reports."""
