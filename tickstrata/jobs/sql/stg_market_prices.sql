-- uses: finite_prices
SELECT DISTINCT ON (date, ticker) * EXCLUDE (loaded_at)
FROM finite_prices
WHERE close > 0
ORDER BY close DESC, volume DESC, open DESC, high DESC, low DESC
