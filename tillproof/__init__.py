"""Load, validate, profile and score the sales feeds of a dining operator on Apache Spark."""

__version__ = "0.1.0"
