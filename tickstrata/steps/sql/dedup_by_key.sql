-- uses: filter_positive_close
SELECT DISTINCT ON (date, ticker) *
FROM filter_positive_close
ORDER BY close DESC, volume DESC, loaded_at DESC
