-- uses: daily_returns, daily_readings
WITH sessions AS (
    SELECT day, avg(daily_return) AS basket, row_number() OVER (ORDER BY day) AS number
    FROM daily_returns
    GROUP BY day
),
changes AS (
    SELECT day AS event_day, value - lag(value) OVER (ORDER BY day) AS rate_change
    FROM daily_readings
    WHERE series = 'selic_daily'
),
rate_events AS (
    SELECT event_day, rate_change, min(number) AS event_session
    FROM changes
    JOIN sessions ON day >= event_day
    WHERE abs(rate_change) > 1e-4 AND event_day >= (SELECT min(day) FROM sessions)
    GROUP BY event_day, rate_change
),
nearby AS (
    SELECT
        event_day, ticker, rate_change,
        number - event_session AS distance,
        daily_return - basket AS abnormal
    FROM daily_returns
    JOIN sessions USING (day)
    JOIN rate_events ON number BETWEEN event_session - 5 AND event_session + 5
)
SELECT
    event_day, ticker, rate_change,
    count(*) FILTER (distance < 0) AS n_before,
    sum(abnormal) FILTER (distance < 0) AS abnormal_before,
    sum(abnormal) FILTER (distance = 0) AS abnormal_on,
    count(*) FILTER (distance > 0) AS n_after,
    sum(abnormal) FILTER (distance > 0) AS abnormal_after
FROM nearby
GROUP BY event_day, ticker, rate_change
HAVING abnormal_on IS NOT NULL
