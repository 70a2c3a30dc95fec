-- uses: project_and_tag
SELECT date, ticker, count(*) AS n_rows FROM project_and_tag GROUP BY date, ticker HAVING n_rows > 1
