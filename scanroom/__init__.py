"""Back-office jobs and analytics for a paper-form scanning office, on PySpark."""

__version__ = "0.1.0"
