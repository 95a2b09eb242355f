"""Anomaly detection models: training on Spark, persistence, scoring and evaluation against labels."""
