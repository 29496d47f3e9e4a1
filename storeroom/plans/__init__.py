"""End-to-end jobs: each takes DataFrames (or a table root) and returns a DataFrame."""
