SELECT date, series, value, loaded_at FROM macro_indicators WHERE isfinite(value)
