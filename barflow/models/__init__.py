"""Tabular Spark ML models, always scored out of sample on years after their training period."""
