-- uses: valid_bars
WITH RECURSIVE traded AS (
    SELECT DISTINCT ticker, day, open, close, volume FROM valid_bars WHERE open > 0 AND volume > 0
),
links AS (
    SELECT one.ticker AS one, other.ticker AS other
    FROM traded AS one
    JOIN traded AS other USING (day, open, close, volume)
    GROUP BY ALL
    HAVING count(DISTINCT day) >= 3
),
reach (ticker, reached) AS (
    SELECT DISTINCT ticker, ticker FROM traded
    UNION
    SELECT ticker, other FROM reach JOIN links ON reached = one
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reach GROUP BY ticker
