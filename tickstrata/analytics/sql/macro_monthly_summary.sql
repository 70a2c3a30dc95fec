-- uses: daily_readings
WITH months AS (
    SELECT
        series, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_readings,
        avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value,
        arg_max(value, day) AS end_value
    FROM daily_readings
    GROUP BY series, month
)
SELECT
    months.*,
    months.end_value / nullif(month_ago.end_value, 0) - 1 AS change_1m,
    months.end_value / nullif(year_ago.end_value, 0) - 1 AS change_12m
FROM months
LEFT JOIN months AS month_ago
    ON month_ago.series = months.series AND month_ago.month + INTERVAL 1 MONTH = months.month
LEFT JOIN months AS year_ago
    ON year_ago.series = months.series AND year_ago.month + INTERVAL 12 MONTH = months.month
