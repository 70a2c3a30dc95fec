"""Machine learning models trained on historical price and macro data."""
