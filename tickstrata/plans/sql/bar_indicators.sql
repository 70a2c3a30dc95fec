-- The return and the moving averages of every valid bar.
-- uses: gold_market_daily
SELECT date, ticker, close, daily_return, sma_7, sma_30
FROM gold_market_daily
WHERE date IS NOT NULL AND ticker IS NOT NULL
