"""Readers for the raw tables and the store for the tables the jobs keep."""
