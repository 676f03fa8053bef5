"""Structured Streaming jobs. Each resumes from its checkpoint with exactly-once semantics.

A job takes its input, an output directory and a `RunConfig`, and returns the started query.
"""
