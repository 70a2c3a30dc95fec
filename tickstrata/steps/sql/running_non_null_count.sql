-- uses: pivot_series
SELECT date, ipca_monthly, count(ipca_monthly) OVER (ORDER BY date) AS n_readings FROM pivot_series
