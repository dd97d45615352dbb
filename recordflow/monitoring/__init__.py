"""Health reports on producers, topics and landing jobs."""
