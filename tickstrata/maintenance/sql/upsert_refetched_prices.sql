-- uses: stg_market_prices, extract_market_prices
WITH stored AS (
    SELECT date, ticker, struct_pack(open, high, low, close, volume) AS old_bar
    FROM stg_market_prices
    WHERE date IS NOT NULL AND ticker IS NOT NULL
),
fetched AS (
    SELECT DISTINCT ON (date, ticker)
        date, ticker, struct_pack(open, high, low, close, volume) AS new_bar
    FROM extract_market_prices
    WHERE close > 0
    ORDER BY close DESC, volume DESC, open DESC, high DESC, low DESC
)
SELECT
    date,
    ticker,
    unnest(coalesce(new_bar, old_bar)),
    CASE
        WHEN old_bar IS NULL THEN 'inserted'
        WHEN new_bar IS NULL THEN 'kept'
        WHEN old_bar IS NOT DISTINCT FROM new_bar THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM stored
FULL JOIN fetched USING (date, ticker)
