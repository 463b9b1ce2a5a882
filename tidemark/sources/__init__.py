"""Readers: input tables, file datasets and landed file contents."""
