-- The bronze bars with a date, a ticker and a positive close.
-- uses: finite_prices
SELECT *, CAST(date AS DATE) AS day, CAST(date_trunc('month', date) AS DATE) AS month
FROM finite_prices
WHERE date IS NOT NULL AND ticker IS NOT NULL AND close > 0
