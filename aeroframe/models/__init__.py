"""Learned models over booking data (Spark ML pipelines)."""
