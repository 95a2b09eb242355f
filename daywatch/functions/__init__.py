"""Column functions. Each takes column names or SQL expressions and returns a native `Column`."""
