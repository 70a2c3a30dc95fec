-- The daily closes that have a return.
-- uses: daily_closes
SELECT * FROM daily_closes WHERE daily_return IS NOT NULL
