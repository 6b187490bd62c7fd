"""Column expressions shared by all plans. They run natively in the JVM, without Python UDFs."""
