"""Spark order warehouse and customer reporting mart for a handmade-goods marketplace."""

__version__ = "0.1.0"
