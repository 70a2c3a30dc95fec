-- uses: bar_closes, stg_macro_indicators
WITH dated AS (SELECT * FROM stg_macro_indicators WHERE date IS NOT NULL)
SELECT
    bars.date, ticker, close,
    interest.value AS selic_daily, exchange.value AS usd_brl, inflation.value AS ipca_monthly,
    CASE WHEN exchange.value > 0 THEN close / exchange.value END AS close_usd
FROM bar_closes AS bars
ASOF LEFT JOIN (FROM dated WHERE series = 'selic_daily') AS interest
    ON bars.date >= interest.date
ASOF LEFT JOIN (FROM dated WHERE series = 'usd_brl') AS exchange
    ON bars.date >= exchange.date
ASOF LEFT JOIN (FROM dated WHERE series = 'ipca_monthly') AS inflation
    ON bars.date >= inflation.date
