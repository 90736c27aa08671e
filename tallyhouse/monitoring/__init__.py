"""Job and data quality logging, and job health reports built from those logs."""
