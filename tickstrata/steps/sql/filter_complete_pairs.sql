-- uses: join_on_date
SELECT * FROM join_on_date WHERE basket_return IS NOT NULL AND usd_brl_change IS NOT NULL
