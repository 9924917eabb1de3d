"""End-to-end jobs, each a function from DataFrames to a DataFrame."""
