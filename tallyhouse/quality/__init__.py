"""Data quality checks that gate publication, and audits for issues the checks don't catch."""
