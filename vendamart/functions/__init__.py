"""Column expressions shared by all layers. All run in the JVM, without Python UDFs."""
