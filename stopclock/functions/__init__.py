"""Column expressions. All are native Spark, and none depends on the session time zone."""
