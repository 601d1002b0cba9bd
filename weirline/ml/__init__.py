"""Feature engineering, model training and evaluation with Spark SQL and MLlib."""
