"""Column -> Column building blocks made of native Spark expressions (no Python UDFs)."""
