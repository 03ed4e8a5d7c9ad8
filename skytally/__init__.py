"""Air-traffic analytics on Spark: from raw flight records to reports, trails, networks and models."""

__version__ = "0.1.0"
