"""Utilities for Spark sessions, shared storage and size-limited data transfer between Spark and Python."""
