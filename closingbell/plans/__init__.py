"""Warehouse jobs that orchestrate loads, mart builds and quality checks."""
