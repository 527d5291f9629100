"""Hypothesis settings for property-based tests, where each example runs several Spark jobs."""

from hypothesis import HealthCheck, settings

few_examples = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
