-- uses: companies, load_ticker_metadata
WITH edition AS (
    SELECT DISTINCT ON (ticker) *
    FROM load_ticker_metadata
    WHERE ticker IS NOT NULL
    ORDER BY sector, company_name
)
SELECT
    ticker,
    if(edition.ticker IS NULL, companies.company_name, edition.company_name) AS company_name,
    if(edition.ticker IS NULL, companies.sector, edition.sector) AS sector,
    companies.company_name AS previous_name,
    companies.sector AS previous_sector,
    CASE
        WHEN companies.ticker IS NULL THEN 'inserted'
        WHEN edition.ticker IS NULL THEN 'kept'
        WHEN companies.company_name IS NOT DISTINCT FROM edition.company_name
            AND companies.sector IS NOT DISTINCT FROM edition.sector THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM companies
FULL JOIN edition USING (ticker)
