"""Shared utilities for the corpus operators: input handling, intermediate tables and executor-side array helpers."""
