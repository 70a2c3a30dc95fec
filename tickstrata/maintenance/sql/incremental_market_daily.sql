-- uses: bar_indicators, valid_bars
SELECT *
FROM bar_indicators
JOIN (
    SELECT date, ticker, min(loaded_at) >= TIMESTAMP '2020-12-01' AS is_new
    FROM valid_bars
    GROUP BY date, ticker
) USING (date, ticker)
