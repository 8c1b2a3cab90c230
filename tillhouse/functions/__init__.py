"""Column expressions for amounts, dates and invoice lines. All of them run inside the JVM."""
