"""Per-payload helpers that run inside Spark tasks, for operations with no Spark built-in."""
