-- The true pairs that the approximate search looks for.
-- uses: return_profiles
SELECT
    a.ticker AS ticker_a,
    b.ticker AS ticker_b,
    sum(a.weight * b.weight) AS similarity,
    count(*) AS n_shared_days
FROM return_profiles AS a
JOIN return_profiles AS b ON a.day = b.day AND a.ticker < b.ticker
GROUP BY ticker_a, ticker_b
HAVING similarity >= 0.8
