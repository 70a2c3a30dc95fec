-- uses: gold_market_daily
SELECT date, avg(daily_return) AS basket_return
FROM gold_market_daily
GROUP BY date
