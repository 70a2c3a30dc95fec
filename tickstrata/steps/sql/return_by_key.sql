-- uses: gold_market_daily
SELECT ticker, date, close, daily_return FROM gold_market_daily
