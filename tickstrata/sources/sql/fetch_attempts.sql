-- uses: response_verdicts
SELECT
    feed,
    asked_for,
    count(*) AS n_attempts,
    count(*) FILTER (verdict <> 'usable') AS n_failed,
    CAST(list_position(list(verdict ORDER BY response_id), 'usable') AS BIGINT)
        AS attempts_to_success,
    last(verdict ORDER BY response_id) AS last_verdict
FROM response_verdicts
GROUP BY feed, asked_for
