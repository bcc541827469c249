"""Row-level rules as Spark Column expressions."""
