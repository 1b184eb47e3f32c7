"""Row-level expressions, built as Spark SQL strings to keep query planning fast on wide tables."""
