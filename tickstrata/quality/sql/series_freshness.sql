-- uses: daily_readings
SELECT
    series,
    max(day) AS last_day,
    median(gap) AS usual_gap_days,
    CAST((SELECT max(day) FROM daily_readings) - last_day AS INTEGER) AS days_behind,
    CASE
        WHEN last_day IS NULL THEN 'never_loaded'
        WHEN (SELECT max(day) FROM daily_readings) - last_day > 2 * coalesce(usual_gap_days, 0) + 4
            THEN 'overdue'
        ELSE 'fresh'
    END AS status
FROM series_catalog
LEFT JOIN (
    SELECT *, day - lag(day) OVER (PARTITION BY series ORDER BY day) AS gap FROM daily_readings
) USING (series)
GROUP BY series
