"""Flight data on Spark: time zone normalization, event feeds and streaming airport delay statistics."""

__version__ = "0.1.0"
