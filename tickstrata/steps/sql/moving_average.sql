-- uses: gold_market_daily
SELECT ticker, date, close, sma_7, sma_30 FROM gold_market_daily
