-- uses: bar_indicators
SELECT DISTINCT ON (ticker) ticker, date, close, daily_return, sma_7, sma_30
FROM bar_indicators
ORDER BY date DESC
