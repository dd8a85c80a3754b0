"""Data quality checks on the raw feeds and reconciliation of the rows dropped during cleaning."""
