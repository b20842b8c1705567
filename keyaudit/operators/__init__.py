"""DataFrame-in, DataFrame-out key checks."""
