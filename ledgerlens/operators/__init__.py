"""The analyses, as lazy functions from DataFrames to a DataFrame."""
