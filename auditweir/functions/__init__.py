"""Column expressions. All of them run in the JVM and work on batch and streaming input."""
