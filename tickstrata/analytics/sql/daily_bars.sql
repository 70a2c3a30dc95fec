-- uses: daily_closes, valid_bars
SELECT day, ticker, date AS stamped_at, open, high, low, close, volume, n_stamps
FROM daily_closes
JOIN (
    SELECT day, ticker, count(DISTINCT date) AS n_stamps FROM valid_bars GROUP BY day, ticker
) USING (day, ticker)
