"""Helpers to compare a query's DataFrame with reference SQL run by DuckDB."""
