"""Customer analyses: acquisition and churn, lifetime value and revenue concentration."""
