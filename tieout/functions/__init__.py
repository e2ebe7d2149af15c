"""Column expressions for money, text, dates and match keys. All of them run inside the JVM."""
