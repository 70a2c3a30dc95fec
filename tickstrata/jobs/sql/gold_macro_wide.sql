-- uses: pivot_series
SELECT
    * EXCLUDE (ipca_monthly),
    last_value(ipca_monthly IGNORE NULLS) OVER (ORDER BY date) AS ipca_monthly_last_known
FROM pivot_series
