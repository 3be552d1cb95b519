"""Column expressions shared by the operators; all are JVM-side built-ins."""
