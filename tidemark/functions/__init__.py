"""Column expressions shared by the operators: digests, validity checks, schemas."""
