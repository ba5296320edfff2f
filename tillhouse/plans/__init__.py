"""Batch jobs submitted by a scheduler: seeding, ingestion, model builds and incremental updates."""
