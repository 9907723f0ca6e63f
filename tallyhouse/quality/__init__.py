"""Data quality checks that report issues in the raw data and their impact on the fact tables."""
