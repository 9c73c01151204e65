"""Load daily file deliveries into validated tables, and monitor the pipeline jobs."""

__version__ = "0.1.0"
