"""End-to-end jobs. Each takes its input and output directories and is safe to rerun after a failure."""
