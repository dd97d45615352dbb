"""Structured Streaming jobs that land messages and incrementally update tables from a topic."""
