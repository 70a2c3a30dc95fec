SELECT ticker, company_name, sector FROM ticker_metadata
