"""DataFrame operators not built into Spark, designed so that a skewed key cannot overload a task."""
