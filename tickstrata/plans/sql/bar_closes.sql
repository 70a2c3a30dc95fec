-- The highest close per ticker and exact date.
-- uses: valid_bars
SELECT ticker, date, max(close) AS close FROM valid_bars GROUP BY ticker, date
