"""Analytics on sensor readings. Each query takes and returns DataFrames; use `.limit(n)` for the top rows."""
