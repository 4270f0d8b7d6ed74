"""Column expressions shared by the jobs. All are built from ``pyspark.sql.functions`` so
they stay inside whole-stage code generation."""
