-- uses: run_health_history, gold_market_daily, gold_macro_wide
SELECT
    run_id,
    strftime(finished_at, '%Y-%m-%dT%H:%M:%SZ') AS last_run_utc,
    tests_passed, tests_total, models_succeeded, models_total,
    (SELECT count(*) FROM gold_market_daily) AS market_daily_rows,
    (SELECT count(*) FROM gold_macro_wide) AS macro_wide_rows,
    message,
    CASE WHEN all_passed THEN 'brightgreen' ELSE 'red' END AS color
FROM run_health_history
ORDER BY finished_at DESC, run_id DESC
LIMIT 1
