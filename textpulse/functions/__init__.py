"""Column expressions: text, labels, time and sequences. All of them run inside the JVM."""
