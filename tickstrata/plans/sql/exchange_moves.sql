-- The exchange rate's change on each day that has one, beside that day's interest rate.
-- uses: daily_readings
SELECT day, exchange_change, value AS interest_rate
FROM (
    SELECT day, value / lag(value) OVER (ORDER BY day) - 1 AS exchange_change
    FROM daily_readings
    WHERE series = 'usd_brl' AND value > 0
)
LEFT JOIN (SELECT * FROM daily_readings WHERE series = 'selic_daily') USING (day)
WHERE exchange_change IS NOT NULL
