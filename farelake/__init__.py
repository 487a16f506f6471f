"""A layered data lake for taxi trips on PySpark: queue, raw, bronze, silver and gold."""

__version__ = "0.1.0"
