"""Batch jobs that take DataFrames and an output directory. Each is safe to interrupt and rerun."""
