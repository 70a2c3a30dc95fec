-- uses: report_price_trend, report_macro_series, report_latest_returns, report_headline_stats
WITH datasets (dataset, n_rows, first_date, last_date) AS (
    SELECT 'report_price_trend', count(*), min(date), max(date) FROM report_price_trend
    UNION ALL
    SELECT 'report_macro_series', count(*), min(date), max(date) FROM report_macro_series
    UNION ALL
    SELECT 'report_latest_returns', count(*), min(date), max(date) FROM report_latest_returns
    UNION ALL
    SELECT 'report_headline_stats', count(*), NULL, NULL FROM report_headline_stats
)
SELECT *, '2021-01-29 22:30 UTC' AS generated_at FROM datasets
