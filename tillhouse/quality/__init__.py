"""Data tests that gate publishing, and audits that diagnose data quality issues in the source."""
