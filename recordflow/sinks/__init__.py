"""Data sinks. Every sink only adds files; none deletes or overwrites data."""
