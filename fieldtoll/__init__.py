"""Clean, store, map and analyse reports of farm losses from disasters with Apache Spark."""

__version__ = "0.1.0"
