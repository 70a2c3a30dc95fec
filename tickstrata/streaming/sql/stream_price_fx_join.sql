-- uses: bar_closes, daily_readings
SELECT date, ticker, close, value AS usd_brl, close / value AS close_usd
FROM bar_closes
JOIN daily_readings ON day = CAST(date AS DATE) AND series = 'usd_brl' AND value > 0
