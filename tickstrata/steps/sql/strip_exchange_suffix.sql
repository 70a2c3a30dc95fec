SELECT DISTINCT ticker, CASE WHEN ticker LIKE '%.SA' THEN left(ticker, -3) ELSE ticker END AS symbol
FROM ticker_universe
