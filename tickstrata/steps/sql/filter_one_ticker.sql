-- uses: stg_market_prices
SELECT * FROM stg_market_prices WHERE ticker = 'ZORVA3.SA'
