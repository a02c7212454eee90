"""Native column expressions, all evaluated inside the JVM."""
