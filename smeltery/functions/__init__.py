"""Column expressions. None of them depends on the session's time zone or ANSI mode."""
