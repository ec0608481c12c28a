"""Post-campaign analysis of paid-media data on Apache Spark."""

__version__ = "0.1.0"
