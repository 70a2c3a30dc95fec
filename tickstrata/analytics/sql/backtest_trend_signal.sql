-- uses: daily_closes, daily_readings
WITH averaged AS (
    SELECT
        ticker, day, daily_return,
        avg(close) OVER (history ROWS 6 PRECEDING) AS fast,
        avg(close) OVER (history ROWS 29 PRECEDING) AS slow
    FROM daily_closes
    WINDOW history AS (PARTITION BY ticker ORDER BY day)
),
positions AS (
    SELECT
        *,
        lag(fast - slow > 1e-8 * slow) OVER history AS invested,
        lag(fast - slow > 1e-8 * slow, 2, false) OVER history AS was_invested
    FROM averaged
    WINDOW history AS (PARTITION BY ticker ORDER BY day)
),
earnings AS (
    SELECT positions.*, coalesce(value, 0) / 100 AS interest
    FROM positions
    ASOF LEFT JOIN (SELECT * FROM daily_readings WHERE series = 'selic_daily') AS rates
        ON positions.day >= rates.day
    WHERE daily_return IS NOT NULL
)
SELECT
    ticker,
    count(*) AS n_days,
    count(*) FILTER (invested) AS n_invested,
    count(*) FILTER (invested AND NOT was_invested) AS n_entries,
    product(1 + CASE WHEN invested THEN daily_return ELSE interest END) AS strategy_growth,
    product(1 + daily_return) AS hold_growth,
    product(1 + interest) AS cash_growth
FROM earnings
GROUP BY ticker
