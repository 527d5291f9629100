"""Shared test utilities: row builders, generated tables and a reference engine for comparisons."""
