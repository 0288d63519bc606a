"""Column expressions used across the analyses.  All run inside the JVM."""
