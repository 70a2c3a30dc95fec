-- uses: gold_market_daily
SELECT row_number() OVER (ORDER BY date) AS position, date, close, sma_7, sma_30
FROM gold_market_daily
WHERE ticker = 'ZORVA3.SA'
