-- Each sector's mean return per day.
-- uses: daily_returns
SELECT sector, day, avg(daily_return) AS basket FROM daily_returns GROUP BY sector, day
