"""Batch extract, transform and load jobs, and the nightly workflow that runs them in sequence."""
