-- The verdict on each macro response.
-- uses: macro_elements
SELECT
    response_id,
    code,
    n_elements,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_valid(payload) IS NOT TRUE THEN 'malformed'
        WHEN n_elements IS NULL THEN 'no_data'
        WHEN n_dated < n_elements THEN 'bad_date'
        ELSE 'usable'
    END AS verdict
FROM macro_payloads
LEFT JOIN (
    SELECT response_id, count(*) AS n_elements, count(date) AS n_dated
    FROM macro_elements
    GROUP BY response_id
) USING (response_id)
