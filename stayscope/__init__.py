"""Subscriber churn analytics and retention planning on Apache Spark."""

__version__ = "0.1.0"
