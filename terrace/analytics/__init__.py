"""Gold-layer reports. Each takes DataFrames, such as `silver.sales`, and returns a DataFrame."""
