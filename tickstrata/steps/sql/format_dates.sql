SELECT
    run_id,
    strftime(finished_at, '%Y-%m-%d') AS day,
    strftime(finished_at, '%d/%m/%Y') AS day_first,
    strftime(finished_at, '%Y-%m-%d %H:%M UTC') AS utc_minute,
    strftime(finished_at, '%Y-%m-%dT%H:%M:%SZ') AS utc_second
FROM run_results
