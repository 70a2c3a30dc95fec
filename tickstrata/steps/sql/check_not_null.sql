SELECT date, series, loaded_at FROM macro_indicators WHERE isfinite(value) IS NOT TRUE
