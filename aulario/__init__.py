"""A Spark warehouse for annual school enrollment data: load, validate, maintain and analyze."""
