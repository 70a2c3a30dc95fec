-- The verdicts of both JSON feeds, stacked.
-- uses: macro_verdicts, fallback_verdicts
SELECT 'macro' AS feed, CAST(code AS VARCHAR) AS asked_for, response_id, verdict, n_elements
FROM macro_verdicts
UNION ALL
SELECT 'fallback', symbol, response_id, verdict, n_elements
FROM fallback_verdicts
