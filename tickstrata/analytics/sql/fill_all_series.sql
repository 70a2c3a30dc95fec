-- uses: daily_readings
SELECT
    day,
    series,
    last_value(value IGNORE NULLS) OVER so_far AS last_known,
    max(day) FILTER (value IS NOT NULL) OVER so_far AS reading_day,
    count(value) OVER so_far AS n_readings
FROM (
    SELECT series, unnest((SELECT list(DISTINCT day) FROM daily_readings)) AS day
    FROM (SELECT DISTINCT series FROM daily_readings)
)
LEFT JOIN daily_readings USING (series, day)
WINDOW so_far AS (PARTITION BY series ORDER BY day)
