-- uses: bar_closes
SELECT
    *,
    count(*) OVER past_year AS n_bars,
    max(close) OVER past_year AS year_high,
    min(close) OVER past_year AS year_low,
    (year_high - close) / year_high AS below_high
FROM bar_closes
WINDOW past_year AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 365 DAYS PRECEDING)
