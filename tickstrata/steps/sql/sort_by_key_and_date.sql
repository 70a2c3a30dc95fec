-- uses: stg_macro_indicators
SELECT *, row_number() OVER (ORDER BY series, date) AS position FROM stg_macro_indicators
