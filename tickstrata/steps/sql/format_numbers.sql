-- uses: filter_positive_close
SELECT ticker, date, printf('%,.2f', close) AS close, printf('%,d', volume) AS volume
FROM (
    SELECT DISTINCT ON (ticker) *
    FROM filter_positive_close
    ORDER BY date DESC, close DESC, volume DESC
)
