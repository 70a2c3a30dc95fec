-- uses: project_and_tag
SELECT * FROM project_and_tag WHERE date >= TIMESTAMP '2019-01-01'
