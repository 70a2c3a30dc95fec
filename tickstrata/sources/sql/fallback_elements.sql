-- Every bar in the first result of every well-formed fallback response.
SELECT
    response_id,
    json_type(bar, '$.date') NOT IN ('BIGINT', 'UBIGINT', 'NULL') AS bad_date,
    CASE WHEN NOT bad_date THEN try_cast(bar ->> '$.date' AS BIGINT) END AS seconds,
    make_timestamp(seconds * 1000000) AS date,
    list_transform(
        [bar -> '$.open', bar -> '$.high', bar -> '$.low', bar -> '$.close'],
        lambda price: CASE WHEN json_type(price) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND isfinite(try_cast(price AS DOUBLE)) THEN try_cast(price AS DOUBLE) END
    ) AS prices,
    CASE WHEN json_type(bar, '$.volume') IN ('BIGINT', 'UBIGINT')
        THEN try_cast(bar ->> '$.volume' AS BIGINT) END AS volume
FROM (
    SELECT
        response_id,
        unnest(json_extract(try_cast(payload AS JSON), '$.results[0].historicalDataPrice[*]'))
            AS bar
    FROM fallback_payloads
)
