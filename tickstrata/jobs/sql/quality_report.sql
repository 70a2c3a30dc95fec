-- uses: stg_macro_indicators, stg_market_prices, gold_macro_wide, gold_market_daily
WITH nulls (relation, names, counts) AS (
    SELECT 'macro_indicators', ['date', 'series', 'value'], [
        count(*) - count(date), count(*) - count(series),
        count(*) FILTER (isfinite(value) IS NOT TRUE)
    ] FROM macro_indicators
    UNION ALL
    SELECT 'market_prices', ['date', 'ticker', 'close'], [
        count(*) - count(date), count(*) - count(ticker),
        count(*) FILTER (isfinite(close) IS NOT TRUE)
    ] FROM market_prices
    UNION ALL
    SELECT 'stg_macro_indicators', ['date', 'series', 'value'], [
        count(*) - count(date), count(*) - count(series), count(*) - count(value)
    ] FROM stg_macro_indicators
    UNION ALL
    SELECT 'stg_market_prices', ['date', 'ticker', 'close'], [
        count(*) - count(date), count(*) - count(ticker), count(*) - count(close)
    ] FROM stg_market_prices
    UNION ALL
    SELECT 'gold_macro_wide', ['date'], [count(*) - count(date)] FROM gold_macro_wide
    UNION ALL
    SELECT 'gold_market_daily', ['date', 'ticker'], [
        count(*) - count(date), count(*) - count(ticker)
    ] FROM gold_market_daily
),
outcomes (relation, check_name, column_names, failures) AS (
    SELECT relation, 'not_null', unnest(names), unnest(counts) FROM nulls
    UNION ALL
    SELECT 'gold_macro_wide', 'unique', 'date', count(date)
    FROM (SELECT date FROM gold_macro_wide GROUP BY date HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_macro_indicators', 'unique_combination', 'date,series', count(*)
    FROM (SELECT 1 FROM stg_macro_indicators GROUP BY date, series HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_market_prices', 'unique_combination', 'date,ticker', count(*)
    FROM (SELECT 1 FROM stg_market_prices GROUP BY date, ticker HAVING count(*) > 1)
    UNION ALL
    SELECT 'gold_market_daily', 'unique_combination', 'date,ticker', count(*)
    FROM (SELECT 1 FROM gold_market_daily GROUP BY date, ticker HAVING count(*) > 1)
    UNION ALL
    SELECT 'stg_macro_indicators', 'accepted_values', 'series', count(DISTINCT series)
    FROM stg_macro_indicators ANTI JOIN series_catalog USING (series)
    UNION ALL
    SELECT 'stg_market_prices', 'between', 'close', count(*) FROM stg_market_prices WHERE close <= 0
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM outcomes
