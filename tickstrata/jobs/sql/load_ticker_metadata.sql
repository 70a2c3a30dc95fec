WITH records AS (
    SELECT file_name, unnest(texts) AS record, generate_subscripts(texts, 1) AS number
    FROM (
        SELECT
            file_name,
            regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"?|[^"\r\n])+') AS texts
        FROM metadata_files
    )
),
split AS (
    SELECT
        file_name,
        number,
        list_transform(
            regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^",]*)', 1),
            lambda field: nullif(
                CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, ''
            )
        ) AS fields
    FROM records
    WHERE regexp_full_match(',' || record, '(,((?:"[^"]*")+|[^",]*)){3}')
)
SELECT file_name, fields[1] AS ticker, fields[2] AS company_name, fields[3] AS sector
FROM split
WHERE number > 1 AND file_name IN (
    SELECT file_name FROM split WHERE number = 1 AND fields = ['ticker', 'company_name', 'sector']
)
