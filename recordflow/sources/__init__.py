"""Data sources: tables, topics, web services, landing directories and fallback lists."""
