-- uses: monthly_returns, stg_macro_indicators
SELECT
    ticker, month, close, monthly_return AS nominal_return, inflation_pct,
    (1 + monthly_return) / nullif(1 + inflation_pct / 100, 0) - 1 AS real_return
FROM monthly_returns
LEFT JOIN (
    SELECT CAST(date_trunc('month', date) AS DATE) AS month, arg_max(value, date) AS inflation_pct
    FROM stg_macro_indicators
    WHERE series = 'ipca_monthly'
    GROUP BY month
) USING (month)
