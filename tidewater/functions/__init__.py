"""Column expressions: the per-value parsers of the log, as native Spark expressions."""
