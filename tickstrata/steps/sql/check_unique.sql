SELECT ticker, count(ticker) AS n_rows FROM ticker_metadata GROUP BY ticker HAVING n_rows > 1
