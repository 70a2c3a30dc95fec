-- uses: gold_market_daily
SELECT
    row_number() OVER (ORDER BY daily_return * 100 DESC, ticker) AS position,
    date,
    strftime(date, '%Y-%m-%d') AS as_of,
    ticker,
    company_name,
    daily_return * 100 AS return_pct,
    CASE WHEN daily_return >= 0 THEN 'up' ELSE 'down' END AS direction
FROM gold_market_daily
WHERE date = (SELECT max(date) FROM gold_market_daily)
