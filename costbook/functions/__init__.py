"""Column expressions for money, codes and dates. All of them evaluate inside the JVM."""
