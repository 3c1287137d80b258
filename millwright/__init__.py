"""A predictive-maintenance warehouse for machine tools, trucks, air compressors and pumps, built on PySpark."""

__version__ = "0.2.0"
