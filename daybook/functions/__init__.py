"""Column expressions. Like Spark's built-in functions, they accept columns or column names."""
