"""Change data capture from full table snapshots: change feeds, version histories and upserts."""
