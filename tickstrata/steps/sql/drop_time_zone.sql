SELECT
    *,
    CASE WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:\d\d)?')
        THEN try_strptime(left(text, 19), '%Y-%m-%d %H:%M:%S') END AS date
FROM (SELECT date AS text, count(*) AS n_rows FROM primary_bars GROUP BY date)
