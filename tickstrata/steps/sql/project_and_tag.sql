SELECT
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:\d\d)?')
        THEN try_strptime(left(date, 19), '%Y-%m-%d %H:%M:%S') END AS date,
    ticker,
    CASE WHEN isfinite(open) THEN open END AS open,
    CASE WHEN isfinite(high) THEN high END AS high,
    CASE WHEN isfinite(low) THEN low END AS low,
    CASE WHEN isfinite(close) THEN close END AS close,
    volume
FROM primary_bars
