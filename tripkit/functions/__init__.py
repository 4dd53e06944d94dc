"""Column expressions shared by the reports and jobs. Every helper returns a native Spark ``Column``,
so plans stay inside whole-stage code generation."""
