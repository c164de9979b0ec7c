"""Column expressions: cleaning, parsing and escaping, all evaluated inside the JVM."""
