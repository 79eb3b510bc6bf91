"""Order warehouse and customer report mart for a handmade-goods marketplace, built on PySpark."""

__version__ = "0.1.0"
