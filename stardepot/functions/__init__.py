"""Column expressions built from Spark built-ins, so they stay inside codegen."""
