"""Jobs that ingest source data into the warehouse's raw layer."""
