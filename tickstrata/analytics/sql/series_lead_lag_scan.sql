-- uses: daily_returns, daily_readings
WITH sessions AS (
    SELECT day, avg(daily_return) AS basket, row_number() OVER (ORDER BY day) AS number
    FROM daily_returns
    GROUP BY day
),
moves AS (
    SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS lag_sessions
    FROM (
        SELECT series, day, value - lag(value) OVER (PARTITION BY series ORDER BY day) AS change
        FROM daily_readings
    )
)
SELECT
    series,
    lag_sessions,
    count(change + later.basket) AS n_pairs,
    CASE WHEN n_pairs >= 20 THEN nullif(corr(change, later.basket), 'NaN') END AS correlation
FROM moves
LEFT JOIN sessions AS same_day USING (day)
LEFT JOIN sessions AS later ON later.number = same_day.number + lag_sessions
GROUP BY series, lag_sessions
