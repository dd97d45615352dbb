"""Brute-force reference implementations. Each is named after its plan and yields the expected rows."""
