"""Column expressions. All run natively in the JVM, except user-defined functions."""
