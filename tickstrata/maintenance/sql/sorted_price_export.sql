-- uses: stg_market_prices
SELECT row_number() OVER (ORDER BY ticker, date) AS position, ticker, date, close, volume
FROM stg_market_prices
