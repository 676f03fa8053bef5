"""Transformations that take and return DataFrames, independent of input paths."""
