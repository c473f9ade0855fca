"""DataFrame transformations. They take DataFrames, not paths, and never mutate their input."""
