SELECT
    response_id,
    symbol,
    coalesce(json_valid(payload), false) AS well_formed,
    CASE WHEN json_type(bars) = 'ARRAY' THEN CAST(json_array_length(bars) AS BIGINT) END AS n_bars
FROM (
    SELECT *, json_extract(try_cast(payload AS JSON), '$.results[0].historicalDataPrice') AS bars
    FROM fallback_payloads
)
