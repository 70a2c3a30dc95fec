-- uses: run_results_summary
SELECT
    *,
    coalesce(tests_total > 0 AND tests_passed = tests_total, false) AS all_passed,
    CASE WHEN tests_total > 0 THEN concat(tests_passed, '/', tests_total, ' tests passing')
        ELSE 'unknown' END AS message
FROM run_results_summary
