"""Column -> Column building blocks, all built-in Spark SQL expressions."""
