"""Column expressions. All run in the JVM, and none fails on bad input."""
