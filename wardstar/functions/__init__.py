"""Column expressions that have no single Spark built-in, or whose naive implementation is incorrect."""
