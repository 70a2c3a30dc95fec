-- uses: stg_macro_indicators
SELECT
    date,
    max(value) FILTER (series = 'selic_daily') AS selic_daily,
    max(value) FILTER (series = 'usd_brl') AS usd_brl,
    max(value) FILTER (series = 'ipca_monthly') AS ipca_monthly
FROM stg_macro_indicators
GROUP BY date
