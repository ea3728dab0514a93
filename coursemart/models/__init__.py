"""Models trained on sales and engagement data."""
