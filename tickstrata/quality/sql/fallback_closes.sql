-- The fallback source's last positive close per symbol and day.
-- uses: scan_fallback_quotes
SELECT DISTINCT ON (symbol, day) symbol, CAST(date AS DATE) AS day, close
FROM scan_fallback_quotes
WHERE close > 0
ORDER BY date DESC, close DESC
