"""Vehicle safety analytics on Spark: find vehicles with many complaints and few recalls."""

__version__ = "0.1.0"
