"""Pipelines built from the operators: lazily derived tables and the jobs that write them."""
