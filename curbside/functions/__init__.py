"""Column expressions shared by the operators. All are built-ins that run inside the JVM."""
