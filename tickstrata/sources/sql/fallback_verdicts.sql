-- The verdict on each fallback response.
-- uses: fallback_elements
SELECT
    response_id,
    symbol,
    n_elements,
    CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN json_valid(payload) IS NOT TRUE THEN 'malformed'
        WHEN n_elements IS NULL THEN 'no_data'
        WHEN bad_date THEN 'bad_date'
        ELSE 'usable'
    END AS verdict
FROM fallback_payloads
LEFT JOIN (
    SELECT response_id, count(*) AS n_elements, bool_or(bad_date) AS bad_date
    FROM fallback_elements
    GROUP BY response_id
) USING (response_id)
