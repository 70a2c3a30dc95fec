-- uses: macro_elements
SELECT day_text AS text, count(*) AS n_rows, date FROM macro_elements GROUP BY day_text, date
