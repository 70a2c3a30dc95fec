-- uses: run_entries
SELECT
    nullif(regexp_extract(unique_id, '^(test|model)\.', 1), '') AS kind,
    status,
    count(*) AS n_entries
FROM run_entries
GROUP BY kind, status
