"""Models for sales and job runs. Fitting is deterministic."""
