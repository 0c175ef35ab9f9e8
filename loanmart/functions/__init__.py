"""Column expressions. Each takes column names and gives the same result with ANSI mode on or off."""
