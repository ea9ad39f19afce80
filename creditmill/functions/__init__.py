"""Column expressions that use only built-in Spark functions and tolerate malformed values, even in ANSI mode."""
