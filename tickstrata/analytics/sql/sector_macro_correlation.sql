-- uses: sector_baskets, exchange_moves
SELECT
    sector,
    CAST(date_trunc('quarter', day) AS DATE) AS quarter_start,
    count(*) AS n_observations,
    CASE WHEN count(DISTINCT interest_rate) > 1
        THEN nullif(corr(basket, interest_rate), 'NaN') END AS corr_selic,
    nullif(corr(basket, exchange_change), 'NaN') AS corr_usd_brl
FROM sector_baskets
JOIN exchange_moves USING (day)
GROUP BY sector, quarter_start
