"""Column functions: built-in Spark expressions, evaluated inside whole-stage codegen."""
