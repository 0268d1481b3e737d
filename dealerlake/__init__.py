"""Dealer analytics on Spark: clean raw dealership files, keep a warehouse of cars,
customers and prospects up to date in batch or from a change stream, answer
dashboard queries, and train recommenders with MLlib."""

__version__ = "0.1.0"
