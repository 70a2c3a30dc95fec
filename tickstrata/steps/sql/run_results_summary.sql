-- uses: run_entries
SELECT run_id, deployment, finished_at, tests_passed, tests_total, models_succeeded, models_total
FROM run_results
LEFT JOIN (
    SELECT
        run_id,
        count(*) FILTER (starts_with(unique_id, 'test.') AND status = 'pass') AS tests_passed,
        count(*) FILTER (starts_with(unique_id, 'test.')) AS tests_total,
        count(*) FILTER (starts_with(unique_id, 'model.') AND status = 'success')
            AS models_succeeded,
        count(*) FILTER (starts_with(unique_id, 'model.')) AS models_total
    FROM run_results
    LEFT JOIN run_entries USING (run_id)
    WHERE json_type(try_cast(payload AS JSON), '$.results') = 'ARRAY'
    GROUP BY run_id
) USING (run_id)
