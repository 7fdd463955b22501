"""DataFrame-in, DataFrame-out operators; every column name is a parameter."""
