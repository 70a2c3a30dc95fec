-- uses: basket_return, change_single_series
SELECT * FROM basket_return JOIN change_single_series USING (date)
