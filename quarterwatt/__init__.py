"""Quarter-hour analytics for a portfolio of wind and solar plants, built on PySpark."""

__version__ = "0.1.0"
