"""Jobs: the operators wired to the project's tables, each a function of (spark, tables folder)."""
