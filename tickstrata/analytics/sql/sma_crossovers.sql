-- uses: bar_indicators
SELECT
    ticker, date, CASE WHEN sma_7 > sma_30 THEN 'up' ELSE 'down' END AS direction,
    close, sma_7, sma_30
FROM bar_indicators
WHERE abs(sma_7 - sma_30) > 1e-8 * sma_30
QUALIFY direction <> lag(direction) OVER (PARTITION BY ticker ORDER BY date)
