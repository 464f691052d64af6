"""Column expressions shared by the jobs (Column -> Column, all JVM-side)."""
