-- Each ticker's last whole bar of a day, with its sector and its return, if it has one.
-- uses: valid_bars
SELECT
    bars.*,
    coalesce(sector, 'Unknown') AS sector,
    close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS daily_return
FROM (
    SELECT DISTINCT ON (ticker, day) *
    FROM valid_bars
    ORDER BY date DESC, close DESC, volume DESC, open DESC, high DESC, low DESC
) AS bars
LEFT JOIN (SELECT ticker, min(sector) AS sector FROM ticker_metadata GROUP BY ticker) USING (ticker)
