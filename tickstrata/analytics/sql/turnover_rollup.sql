-- uses: daily_closes
SELECT
    CASE
        WHEN sector IS NULL AND month IS NULL THEN 'total'
        WHEN sector IS NULL THEN 'month'
        WHEN month IS NULL THEN 'sector'
        ELSE 'sector_month'
    END AS level,
    sector,
    month,
    count(DISTINCT ticker) AS n_tickers,
    count(*) AS n_bars,
    CAST(sum(volume) AS BIGINT) AS volume,
    sum(close * volume) AS turnover
FROM daily_closes
WHERE volume > 0
GROUP BY CUBE (sector, month)
HAVING count(*) > 0
