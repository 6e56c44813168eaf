"""Load, validate and enrich packets of rangeland monitoring data with Spark."""

__version__ = "0.1.0"
