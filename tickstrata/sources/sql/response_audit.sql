-- uses: response_verdicts
SELECT
    feed,
    response_id,
    verdict,
    CASE WHEN verdict = 'usable' THEN n_elements END AS n_elements,
    verdict = 'usable'
        AND response_id = max(response_id) OVER (PARTITION BY feed, asked_for, verdict) AS chosen
FROM response_verdicts
