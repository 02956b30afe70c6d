"""Column expressions (JVM-side, codegen-friendly) shared by all jobs."""
