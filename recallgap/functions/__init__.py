"""Column expressions for dates, names, delimited text and JSON values. All run in the JVM."""
