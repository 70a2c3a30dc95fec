-- uses: return_by_key
SELECT *, row_number() OVER (ORDER BY daily_return DESC, ticker, date) AS position
FROM return_by_key
