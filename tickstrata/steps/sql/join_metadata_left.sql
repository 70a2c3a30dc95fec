-- uses: gold_market_daily
SELECT ticker, date, close, company_name, sector FROM gold_market_daily
