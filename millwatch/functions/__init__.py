"""Column expression helpers. They take column names or SQL strings, and all expressions run inside the JVM."""
