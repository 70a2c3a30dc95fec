-- uses: daily_closes, exchange_moves
SELECT
    ticker,
    count(daily_return + exchange_change) AS n_observations,
    CASE WHEN count(DISTINCT interest_rate) FILTER (daily_return IS NOT NULL) > 1
        THEN nullif(corr(daily_return, interest_rate), 'NaN') END AS corr_selic,
    nullif(corr(daily_return, exchange_change), 'NaN') AS corr_usd_brl
FROM daily_closes
LEFT JOIN exchange_moves USING (day)
GROUP BY ticker
