"""E-commerce clickstream analytics on Spark: cleaning, funnels, retention, buyer value and serving tables."""

__version__ = "0.1.0"
