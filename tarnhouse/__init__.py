"""A PySpark lakehouse for sales, economic, weather and public-transport data."""

__version__ = "0.1.0"
