"""Column expressions. None of them uses a Python UDF or depends on the session time zone."""
