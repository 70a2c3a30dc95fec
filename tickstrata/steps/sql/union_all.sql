-- uses: filter_since, scan_fallback_json
SELECT *, 'primary' AS source FROM filter_since
UNION ALL
SELECT *, 'fallback' FROM scan_fallback_json
