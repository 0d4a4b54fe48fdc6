"""Column expressions that use built-in Spark functions wherever possible."""
