-- uses: bar_closes
WITH troughs AS (
    SELECT DISTINCT ON (ticker) ticker, date AS trough, peak, 1 - close / peak AS fall
    FROM (SELECT *, max(close) OVER (PARTITION BY ticker ORDER BY date) AS peak FROM bar_closes)
    ORDER BY fall DESC, trough
)
SELECT
    ticker,
    fall AS max_drawdown,
    min(date) FILTER (fall > 0 AND close = peak) AS peak_date,
    min(trough) FILTER (fall > 0) AS trough_date,
    min(date) FILTER (fall > 0 AND date > trough AND close >= peak) AS recovery_date
FROM troughs
JOIN bar_closes USING (ticker)
GROUP BY ticker, fall
