"""Order analytics, data quality and A/B testing for an online marketplace, on Apache Spark."""

__version__ = "0.1.0"
