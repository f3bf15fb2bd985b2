"""Column expressions for timestamps, code mappings and exact ratios. All run inside the JVM."""
