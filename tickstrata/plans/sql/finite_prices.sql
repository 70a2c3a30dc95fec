-- The bronze bars, with non-finite prices as null.
SELECT
    date,
    ticker,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    volume,
    loaded_at
FROM market_prices
