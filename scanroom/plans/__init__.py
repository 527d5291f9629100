"""Scheduled jobs that read tables, apply operators and publish results."""
