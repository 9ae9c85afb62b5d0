"""Column expressions shared by the operators. All are Spark built-ins, so
they compile into whole-stage generated code and never leave the JVM."""
