"""Column expression helpers. Inputs are column names or SQL expressions, passed as strings."""
