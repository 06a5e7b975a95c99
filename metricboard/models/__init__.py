"""Spark ML models over per-member features. The features are plain aggregations of the fact table."""
