"""Vehicle tracking and paint quality analytics for a car paint shop, on Spark."""

__version__ = "0.1.0"
