"""Column expressions for paths, timestamps and text, using only built-in Spark functions."""
