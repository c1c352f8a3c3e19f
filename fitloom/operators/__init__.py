"""DataFrame transformations: each takes one or more DataFrames and returns a DataFrame."""
