"""Distributed DataFrame operators for cases where the naive Spark implementation would not scale."""
