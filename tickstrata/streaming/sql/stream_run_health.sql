-- uses: run_health_history
SELECT
    deployment,
    count(*) AS n_runs,
    count(*) FILTER (all_passed) AS n_healthy,
    arg_max(run_id, place) AS last_run_id,
    max(finished_at) AS last_run_at,
    arg_max(message, place) AS message,
    count(*) - coalesce(max(place) FILTER (all_passed), 0) AS unhealthy_streak
FROM (
    SELECT *, row_number() OVER (PARTITION BY deployment ORDER BY finished_at, run_id) AS place
    FROM run_health_history
)
GROUP BY deployment
