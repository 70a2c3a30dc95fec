-- Every element of every macro response that is a JSON array, with its date and value read.
SELECT
    response_id,
    day_text,
    value_text,
    CASE WHEN regexp_full_match(day_text, '\d{1,2}/\d{1,2}/\d{4}')
        THEN try_strptime(day_text, '%d/%m/%Y') END AS date,
    CASE WHEN regexp_full_match(trim(value_text), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(value_text AS DOUBLE))
        THEN try_cast(value_text AS DOUBLE) END AS value
FROM (
    SELECT response_id, element ->> '$.data' AS day_text, element ->> '$.valor' AS value_text
    FROM (
        SELECT response_id, unnest(json_extract(try_cast(payload AS JSON), '$[*]')) AS element
        FROM macro_payloads
    )
)
