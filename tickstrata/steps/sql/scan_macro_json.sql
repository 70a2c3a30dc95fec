-- uses: macro_elements, macro_verdicts
SELECT date, code, response_id, value
FROM (
    SELECT code, max(response_id) AS response_id
    FROM macro_verdicts
    WHERE verdict = 'usable'
    GROUP BY code
)
JOIN macro_elements USING (response_id)
