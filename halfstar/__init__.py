"""Rating analytics on Spark: ingest, split, profile, fit, tune and recommend."""

__version__ = "0.1.0"
