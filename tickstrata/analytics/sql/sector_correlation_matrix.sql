-- uses: sector_baskets
SELECT
    a.sector AS sector_a,
    b.sector AS sector_b,
    count(*) AS n_days,
    covar_samp(a.basket, b.basket) AS covariance,
    nullif(corr(a.basket, b.basket), 'NaN') AS correlation
FROM sector_baskets AS a
JOIN sector_baskets AS b ON a.day = b.day AND a.sector <= b.sector
GROUP BY sector_a, sector_b
