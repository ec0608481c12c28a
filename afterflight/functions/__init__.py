"""Row-level formulas, written as Spark SQL expressions for reuse in batch, streaming and plain SQL."""
