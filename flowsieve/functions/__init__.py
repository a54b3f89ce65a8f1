"""Column expressions and small numeric helpers that run inside Spark tasks."""
