-- One entry per ticker of the stored company list.
SELECT DISTINCT ON (ticker) ticker, company_name, sector
FROM ticker_metadata
WHERE ticker IS NOT NULL
ORDER BY sector, company_name
