"""Loading, monitoring and analysis of taxi trip records on Apache Spark."""

__version__ = "0.1.0"
