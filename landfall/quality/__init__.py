"""Data quality checks on the stored star schema, and audits of the raw data before cleaning."""
