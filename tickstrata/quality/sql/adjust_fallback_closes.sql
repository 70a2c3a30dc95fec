-- uses: fallback_closes
WITH actions AS (
    SELECT
        regexp_replace(ticker, '\.SA$', '') AS symbol,
        CAST(try_strptime(left(date, 19), '%Y-%m-%d %H:%M:%S') AS DATE) AS day,
        max(stock_splits) FILTER (isfinite(stock_splits)) AS split,
        max(dividends) FILTER (isfinite(dividends)) AS dividend
    FROM primary_bars
    WHERE regexp_full_match(date, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d([+-]\d\d:\d\d)?')
    GROUP BY ALL
),
multipliers AS (
    SELECT
        actions.symbol,
        actions.day,
        CASE WHEN split > 0 THEN 1 / split ELSE 1 END
            * CASE WHEN dividend > 0 AND close > dividend THEN 1 - dividend / close ELSE 1 END
            AS multiplier
    FROM actions
    ASOF LEFT JOIN fallback_closes AS closes
        ON closes.symbol = actions.symbol AND actions.day > closes.day
    WHERE split > 0 OR dividend > 0
)
SELECT
    closes.symbol, closes.day, close,
    coalesce(product(multiplier), 1) AS factor, close * factor AS adjusted_close
FROM fallback_closes AS closes
LEFT JOIN multipliers ON multipliers.symbol = closes.symbol AND multipliers.day > closes.day
GROUP BY closes.symbol, closes.day, close
