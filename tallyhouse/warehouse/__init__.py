"""Star schema constraints, dimensions, fact table and summary tables."""
