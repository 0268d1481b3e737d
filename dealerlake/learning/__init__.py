"""Feature engineering, clustering, classifiers and their metrics on Spark MLlib."""
