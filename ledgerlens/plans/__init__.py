"""The analyses, grouped by topic. Each is a function from DataFrames to a lazy DataFrame."""
