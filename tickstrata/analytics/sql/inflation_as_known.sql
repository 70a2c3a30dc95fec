-- uses: bar_closes
SELECT DISTINCT ON (bars.date, ticker)
    bars.date, ticker, close, value AS ipca_known, figures.date AS ipca_date
FROM bar_closes AS bars
LEFT JOIN (FROM macro_indicators WHERE series = 'ipca_monthly' AND isfinite(value)) AS figures
    ON figures.date <= bars.date AND loaded_at <= bars.date
ORDER BY figures.date DESC, loaded_at DESC, value DESC
