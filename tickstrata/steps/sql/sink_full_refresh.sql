SELECT date, series, CASE WHEN isfinite(value) THEN value END AS value FROM macro_indicators
