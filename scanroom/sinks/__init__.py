"""Data sinks: published outputs, the alerts table and shared scratch space."""
