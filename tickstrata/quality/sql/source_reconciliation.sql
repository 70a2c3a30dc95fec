-- uses: scan_primary_bars, fallback_closes
WITH primary_closes AS (
    SELECT DISTINCT ON (ticker, day) ticker, CAST(date AS DATE) AS day, close AS one
    FROM scan_primary_bars
    WHERE close > 0
    ORDER BY date DESC, close DESC
),
counterparts AS (
    SELECT ticker, day, close AS other
    FROM (SELECT DISTINCT ticker FROM primary_closes)
    JOIN fallback_closes ON symbol = regexp_replace(ticker, '\.SA$', '')
)
SELECT
    ticker,
    count(one + other) AS days_both,
    count(*) - count(other) AS days_primary_only,
    count(*) - count(one) AS days_fallback_only,
    count(*) FILTER (one <> other) AS days_unequal,
    avg(abs(one - other) / one) AS mean_gap,
    max(abs(one - other) / one) AS max_gap
FROM primary_closes
FULL JOIN counterparts USING (ticker, day)
GROUP BY ticker
HAVING count(other) > 0
