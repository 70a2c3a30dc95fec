-- uses: project_and_tag
SELECT * FROM project_and_tag WHERE ticker IN (SELECT ticker FROM ticker_universe)
