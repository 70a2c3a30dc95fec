SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(date) AS n_rows
FROM market_prices
GROUP BY ticker
