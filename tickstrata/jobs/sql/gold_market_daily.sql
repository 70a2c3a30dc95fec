-- uses: stg_market_prices, companies
SELECT
    date, ticker, company_name, sector, close, volume,
    close / lag(close) OVER history - 1 AS daily_return,
    avg(close) OVER (history ROWS 6 PRECEDING) AS sma_7,
    avg(close) OVER (history ROWS 29 PRECEDING) AS sma_30
FROM stg_market_prices
LEFT JOIN companies USING (ticker)
WINDOW history AS (PARTITION BY ticker ORDER BY date)
