"""Column expressions for parsing, dates, signal rules and display formatting. All of them run in the JVM."""
