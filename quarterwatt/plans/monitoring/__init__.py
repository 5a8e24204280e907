"""Feed completeness and data quality monitoring."""
