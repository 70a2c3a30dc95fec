SELECT date, ticker, close, loaded_at FROM market_prices WHERE isfinite(close) AND close <= 0
