"""Batch jobs that read input data, apply operators and write the results."""
