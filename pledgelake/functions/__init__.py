"""Row-level expressions. All use Spark SQL built-ins, so they benefit from code generation."""
