"""Data quality checks and audits that diagnose problems in the stored data."""
