"""Data quality checks, check summaries, and audits for data loss and load discrepancies."""
