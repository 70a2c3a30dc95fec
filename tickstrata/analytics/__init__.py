"""Analytics on price and macroeconomic time series."""
