-- Caps whoever exceeds the cap and spreads the excess, again and again until k stops growing.
-- uses: daily_closes
WITH RECURSIVE traded AS (
    SELECT
        month, ticker, sum(close * volume) AS turnover,
        3 / count(*) OVER (PARTITION BY month) AS cap
    FROM daily_closes
    WHERE volume > 0
    GROUP BY month, ticker
),
scales (month, k, n_capped) AS (
    SELECT month, 1 / sum(turnover), CAST(0 AS BIGINT) FROM traded GROUP BY month
    UNION ALL
    SELECT
        month,
        (1 - sum(cap) FILTER (k * turnover > cap)) / sum(turnover) FILTER (k * turnover <= cap),
        count(*) FILTER (k * turnover > cap)
    FROM scales
    JOIN traded USING (month)
    GROUP BY month, n_capped
    HAVING count(*) FILTER (k * turnover > cap) > n_capped
)
SELECT month, ticker, turnover, least(cap, k * turnover) AS weight
FROM traded
JOIN (SELECT month, arg_max(k, n_capped) AS k FROM scales GROUP BY month) USING (month)
