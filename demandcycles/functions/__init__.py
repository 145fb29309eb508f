"""Column expressions for weeks, measures and category names. All run natively in the JVM, without Python UDFs."""
