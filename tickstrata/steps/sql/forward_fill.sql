-- uses: pivot_series
SELECT
    date,
    last_value(selic_daily IGNORE NULLS) OVER so_far AS selic_daily_last_known,
    last_value(usd_brl IGNORE NULLS) OVER so_far AS usd_brl_last_known,
    last_value(ipca_monthly IGNORE NULLS) OVER so_far AS ipca_monthly_last_known
FROM pivot_series
WINDOW so_far AS (ORDER BY date)
