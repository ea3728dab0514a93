"""Clean, enrich, mask, load and analyse course sales with Apache Spark."""

__version__ = "0.2.0"
