-- The recurrence, unrolled: each close counts with a weight that decays by the bar.
-- uses: bar_closes
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS place FROM bar_closes
)
SELECT
    bar.ticker,
    bar.date,
    bar.close,
    sum(past.close * if(past.place = 1, 1, 2 / 8) * pow(6 / 8, bar.place - past.place)) AS ema_7,
    sum(past.close * if(past.place = 1, 1, 2 / 31) * pow(29 / 31, bar.place - past.place)) AS ema_30
FROM numbered AS bar
JOIN numbered AS past ON past.ticker = bar.ticker AND past.place <= bar.place
GROUP BY ALL
