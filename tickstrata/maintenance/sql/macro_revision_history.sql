WITH deliveries AS (
    SELECT date, series, loaded_at, max(value) AS value
    FROM macro_indicators
    WHERE date IS NOT NULL AND series IS NOT NULL AND isfinite(value)
    GROUP BY date, series, loaded_at
),
starts AS (
    SELECT *
    FROM deliveries
    QUALIFY value IS DISTINCT FROM lag(value) OVER (PARTITION BY date, series ORDER BY loaded_at)
)
SELECT
    date, series, row_number() OVER loads AS version, value,
    loaded_at AS valid_from, lead(loaded_at) OVER loads AS valid_to
FROM starts
WINDOW loads AS (PARTITION BY date, series ORDER BY loaded_at)
