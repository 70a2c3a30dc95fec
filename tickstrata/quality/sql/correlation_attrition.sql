-- uses: gold_market_daily, change_single_series
SELECT
    CASE
        WHEN basket IS NULL THEN 'no_return'
        WHEN macro.date IS NULL THEN 'no_macro_row'
        WHEN usd_brl IS NULL THEN 'no_exchange_rate'
        WHEN usd_brl_change IS NULL THEN 'no_previous_rate'
        ELSE 'counted'
    END AS fate,
    count(DISTINCT [bars.date]) AS n_timestamps,
    count(*) AS n_bars
FROM (SELECT date, avg(daily_return) OVER (PARTITION BY date) AS basket FROM gold_market_daily) bars
LEFT JOIN change_single_series AS macro ON macro.date = bars.date
GROUP BY fate
