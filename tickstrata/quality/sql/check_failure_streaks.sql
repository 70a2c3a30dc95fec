-- uses: run_entries
WITH verdicts AS (
    SELECT deployment, unique_id, finished_at, run_id, bool_or(status <> 'pass') AS failing
    FROM run_entries
    WHERE starts_with(unique_id, 'test.') AND status IN ('pass', 'fail', 'error')
    GROUP BY ALL
),
numbered AS (
    SELECT
        *,
        row_number() OVER runs AS place,
        count(*) FILTER (NOT failing) OVER runs AS passes,
        lead(finished_at) OVER runs AS next_at
    FROM verdicts
    WINDOW runs AS (PARTITION BY deployment, unique_id ORDER BY finished_at, run_id)
)
SELECT
    deployment, unique_id, arg_min(run_id, place) AS first_run_id,
    min(finished_at) AS started_at, max(finished_at) AS last_failed_at,
    count(*) AS n_runs, last(next_at ORDER BY place) AS recovered_at
FROM numbered
WHERE failing
GROUP BY deployment, unique_id, passes
