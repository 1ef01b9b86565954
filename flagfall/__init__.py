"""Batch and streaming analytics for metered taxi trips on Apache Spark."""
