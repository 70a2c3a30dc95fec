-- uses: macro_elements
SELECT value_text AS text, count(*) AS n_rows
FROM macro_elements
WHERE value IS NULL
GROUP BY value_text
