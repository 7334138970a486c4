"""Column expressions shared by the operators. All are built-in Spark
expressions, so plans stay inside whole-stage code generation."""
