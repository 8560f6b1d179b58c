"""Column-level helpers that use only built-in Spark expressions."""
