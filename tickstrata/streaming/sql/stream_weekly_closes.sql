-- uses: bar_closes
SELECT
    ticker,
    CAST(date_trunc('week', date) AS DATE) AS week_start,
    count(*) AS n_bars,
    first(close ORDER BY date) AS first_close,
    last(close ORDER BY date) AS last_close,
    min(close) AS min_close,
    max(close) AS max_close
FROM bar_closes
GROUP BY ticker, week_start
