-- uses: fallback_elements
SELECT seconds, count(*) AS n_rows, date FROM fallback_elements GROUP BY seconds, date
