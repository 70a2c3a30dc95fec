SELECT series, count(*) AS n_rows
FROM macro_indicators ANTI JOIN series_catalog USING (series)
WHERE series IS NOT NULL
GROUP BY series
