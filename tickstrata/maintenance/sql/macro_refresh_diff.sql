-- uses: stg_macro_indicators, extract_macro_series
SELECT
    date,
    series,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
        ELSE 'revised' END AS change,
    old_value,
    new_value
FROM (SELECT date, series, value AS old_value FROM stg_macro_indicators)
FULL JOIN (
    SELECT date, series, max(value) AS new_value FROM extract_macro_series GROUP BY date, series
) USING (date, series)
WHERE date IS NOT NULL AND series IS NOT NULL AND old_value IS DISTINCT FROM new_value
