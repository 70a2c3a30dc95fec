-- uses: finite_prices
SELECT
    date_trunc('hour', loaded_at) AS hour_start,
    count(*) AS n_rows,
    count(*) FILTER (date IS NULL OR ticker IS NULL OR close IS NULL OR close <= 0) AS n_invalid,
    count(*) FILTER (delay >= 1) AS n_late,
    CAST(max(delay) AS INTEGER) AS max_delay_days
FROM (SELECT *, CAST(loaded_at AS DATE) - CAST(date AS DATE) AS delay FROM finite_prices)
GROUP BY hour_start
