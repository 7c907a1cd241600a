"""Column expressions. All use Spark built-in functions, so they run within whole-stage code generation."""
