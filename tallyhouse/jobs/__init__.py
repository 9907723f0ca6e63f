"""Jobs that build and maintain the warehouse's target tables. Each is safe to rerun after an interruption."""
