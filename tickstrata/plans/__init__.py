"""DataFrame plans for the warehouse models: silver, gold and dashboard datasets."""
