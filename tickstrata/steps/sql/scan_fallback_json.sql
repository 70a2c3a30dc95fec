-- uses: strip_exchange_suffix, scan_fallback_quotes
SELECT date, ticker, open, high, low, close, volume
FROM strip_exchange_suffix
JOIN scan_fallback_quotes USING (symbol)
