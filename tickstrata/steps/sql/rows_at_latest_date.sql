-- uses: return_by_key
SELECT * FROM return_by_key QUALIFY date = max(date) OVER ()
