"""Column expressions shared by the plans; all of them run in the JVM."""
