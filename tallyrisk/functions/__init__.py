"""Column expressions. All use built-in Spark SQL functions, so they run in the JVM and support streaming."""
