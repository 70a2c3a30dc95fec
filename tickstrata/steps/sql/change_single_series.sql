-- uses: pivot_series
SELECT
    * EXCLUDE (ipca_monthly),
    usd_brl / nullif(lag(usd_brl) OVER (ORDER BY date), 0) - 1 AS usd_brl_change
FROM pivot_series
