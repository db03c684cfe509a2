"""Column expression helpers. Each takes column names, uses only built-in functions and returns
null for unparseable values instead of raising."""
