"""Models trained on sales. Each trains on historical data only and reports the actual outcome with its score."""
