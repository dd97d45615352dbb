"""Maintenance of landed data: compaction, cleanup and backfills."""
