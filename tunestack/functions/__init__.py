"""Column-level functions used by the operators (all JVM-side expressions, no UDFs)."""
