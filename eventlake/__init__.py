"""Event analytics on Spark: shop event streams, and marketing ETL from raw payloads to marts."""

__version__ = "0.1.0"
