-- uses: scan_macro_json
SELECT date, series, value
FROM scan_macro_json
JOIN series_catalog USING (code)
WHERE date >= TIMESTAMP '2019-01-01'
