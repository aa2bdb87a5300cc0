"""DataFrame transformations and estimators. They take DataFrames and column names, never input paths."""
