"""Daily price indices from online shop quotes, computed with Apache Spark."""

__version__ = "0.1.0"
