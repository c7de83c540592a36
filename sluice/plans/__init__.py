"""The jobs: each function takes DataFrames (and run parameters) and returns a DataFrame."""
