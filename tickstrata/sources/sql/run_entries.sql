-- Every entry of every readable results file.
SELECT
    run_id, deployment, finished_at,
    entry ->> '$.unique_id' AS unique_id, entry ->> '$.status' AS status
FROM (
    SELECT
        run_id, deployment, finished_at,
        unnest(json_extract(try_cast(payload AS JSON), '$.results[*]')) AS entry
    FROM run_results
)
