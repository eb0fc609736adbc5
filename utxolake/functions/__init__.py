"""Column expressions and wire-document cleaners shared by the jobs."""
