"""Data quality checks for primary keys, foreign keys and pricing, run as queries instead of enforced on write."""
