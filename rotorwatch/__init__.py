"""Machine-sensor ingest, alerting, data quality and predictive maintenance on PySpark."""

__version__ = "0.1.0"
