-- The highest finite value per series and calendar day.
SELECT series, CAST(date AS DATE) AS day, max(value) AS value
FROM macro_indicators
WHERE date IS NOT NULL AND series IS NOT NULL AND isfinite(value)
GROUP BY series, day
