"""Spark ML models that impute values missing from a source or a course page."""
