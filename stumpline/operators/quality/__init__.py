"""Data quality audits of stored tables. Files enforce no constraints, so these jobs validate them after loading."""
