"""Tillhouse: PySpark jobs for an e-commerce data warehouse, reports and streaming tables."""
