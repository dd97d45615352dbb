"""Shared test helpers: edge-case tables, Python reference implementations and result comparisons."""
