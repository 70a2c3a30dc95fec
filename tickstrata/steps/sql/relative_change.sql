-- uses: stg_market_prices
SELECT date, ticker, (close / nullif(open, 0) - 1) * 100 AS change_pct FROM stg_market_prices
