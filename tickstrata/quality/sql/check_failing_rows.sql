-- uses: finite_prices
SELECT *
FROM (
    SELECT
        'macro_indicators' AS relation,
        unnest([
            CASE WHEN date IS NULL THEN 'null_date' END,
            CASE WHEN series IS NULL THEN 'null_series' END,
            CASE WHEN isfinite(value) IS NOT TRUE THEN 'null_value' END
        ]) AS rule,
        date, series AS name, CASE WHEN isfinite(value) THEN value END AS value, loaded_at
    FROM macro_indicators
    UNION ALL
    SELECT
        'market_prices',
        unnest([
            CASE WHEN date IS NULL THEN 'null_date' END,
            CASE WHEN ticker IS NULL THEN 'null_ticker' END,
            CASE WHEN close IS NULL THEN 'null_close' END,
            CASE WHEN close <= 0 THEN 'close_not_positive' END,
            CASE WHEN close < low OR close > high THEN 'close_outside_range' END
        ]),
        date, ticker, close, loaded_at
    FROM finite_prices
)
WHERE rule IS NOT NULL
