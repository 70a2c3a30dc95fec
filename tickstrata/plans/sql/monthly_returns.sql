-- Each ticker's last close of a month, and its return on the calendar month before.
-- uses: daily_closes
WITH closes AS (
    SELECT ticker, month, arg_max(close, day) AS close FROM daily_closes GROUP BY ticker, month
)
SELECT later.*, later.close / earlier.close - 1 AS monthly_return
FROM closes AS later
LEFT JOIN closes AS earlier
    ON earlier.ticker = later.ticker AND earlier.month + INTERVAL 1 MONTH = later.month
