-- uses: scan_primary_bars, scan_fallback_json
SELECT *, 'primary' AS source
FROM scan_primary_bars
WHERE ticker IN (SELECT ticker FROM ticker_universe)
UNION ALL
SELECT *, 'fallback'
FROM scan_fallback_json
WHERE ticker NOT IN (SELECT ticker FROM scan_primary_bars)
