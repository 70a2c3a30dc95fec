SELECT date, ticker, close, volume, loaded_at FROM market_prices WHERE isfinite(close) AND close > 0
