-- uses: valid_bars
SELECT DISTINCT ON (date, ticker) * EXCLUDE (day, month)
FROM valid_bars
ORDER BY loaded_at DESC, close DESC, volume DESC, open DESC, high DESC, low DESC
