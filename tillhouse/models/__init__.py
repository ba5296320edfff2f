"""Warehouse models: six staging views over the raw tables, and three marts built on those views."""
