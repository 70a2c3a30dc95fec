WITH fates (feed, name, date, fate) AS (
    SELECT 'prices', ticker, date, CASE
        WHEN isfinite(close) IS NOT TRUE THEN 'missing'
        WHEN close <= 0 THEN 'not_positive'
        ELSE 'valid' END
    FROM market_prices
    UNION ALL
    SELECT 'macro', series, date, CASE WHEN isfinite(value) THEN 'valid' ELSE 'missing' END
    FROM macro_indicators
)
SELECT
    feed,
    name,
    count(*) AS bronze_rows,
    count(*) FILTER (fate = 'missing') AS missing_rows,
    count(*) FILTER (fate = 'not_positive') AS not_positive_rows,
    count(*) FILTER (fate = 'valid' AND copy > 1) AS duplicate_rows,
    count(*) FILTER (fate = 'valid' AND copy = 1) AS silver_rows,
    min(date) FILTER (fate = 'valid') AS first_date,
    max(date) FILTER (fate = 'valid') AS last_date
FROM (SELECT *, row_number() OVER (PARTITION BY feed, name, date, fate) AS copy FROM fates)
GROUP BY feed, name
