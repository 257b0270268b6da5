"""Row-level helpers that return Spark SQL expressions composed of built-in functions."""
