"""Column expressions used by the jobs (all JVM-side built-in functions)."""
