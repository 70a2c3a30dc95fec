-- uses: strip_exchange_suffix, extract_market_prices, project_and_tag
SELECT
    ticker,
    symbol,
    coalesce(source, 'skipped') AS outcome,
    coalesce(n_rows, 0) AS n_rows,
    CASE
        WHEN source = 'primary' THEN NULL
        WHEN ticker NOT IN (SELECT ticker FROM primary_bars) THEN 'absent'
        WHEN ticker IN (SELECT ticker FROM project_and_tag WHERE date IS NULL) THEN 'bad_date'
        ELSE 'before_start'
    END AS primary_problem
FROM strip_exchange_suffix
LEFT JOIN (
    SELECT ticker, source, count(*) AS n_rows FROM extract_market_prices GROUP BY ticker, source
) USING (ticker)
