SELECT date, series, max(value) AS value
FROM macro_indicators
WHERE isfinite(value)
GROUP BY date, series
