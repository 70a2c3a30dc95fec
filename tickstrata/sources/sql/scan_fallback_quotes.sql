-- uses: fallback_elements, fallback_verdicts
SELECT
    symbol, response_id, date,
    prices[1] AS open, prices[2] AS high, prices[3] AS low, prices[4] AS close, volume
FROM (
    SELECT symbol, max(response_id) AS response_id
    FROM fallback_verdicts
    WHERE verdict = 'usable'
    GROUP BY symbol
)
JOIN fallback_elements USING (response_id)
WHERE date >= TIMESTAMP '2019-01-01'
