-- Fitted in two simple regressions: first on the basket, then residual on residual.
-- uses: daily_returns, exchange_moves
WITH days AS (
    SELECT ticker, daily_return AS y, b, exchange_change AS x
    FROM (SELECT *, avg(daily_return) OVER (PARTITION BY day) AS b FROM daily_returns)
    JOIN exchange_moves USING (day)
),
residuals AS (
    SELECT
        *,
        y - regr_slope(y, b) OVER (PARTITION BY ticker) * b AS y_rest,
        x - regr_slope(x, b) OVER (PARTITION BY ticker) * b AS x_rest
    FROM days
),
sloped AS (
    SELECT *, nullif(regr_slope(y_rest, x_rest) OVER (PARTITION BY ticker), 'NaN') AS beta
    FROM residuals
)
SELECT
    ticker,
    count(*) AS n_days,
    regr_intercept(y - beta * x, b) AS alpha,
    regr_slope(y - beta * x, b) AS beta_basket,
    max(beta) AS beta_usd_brl,
    1 - var_pop(y_rest - beta * x_rest) / nullif(var_pop(y), 0) AS r_squared
FROM sloped
GROUP BY ticker
HAVING n_days >= 30
