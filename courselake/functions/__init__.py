"""Column expressions using only Spark built-ins. Invalid values yield null instead of raising."""
