"""A Spark data warehouse for stock prices and macroeconomic time series."""

__version__ = "0.1.0"
