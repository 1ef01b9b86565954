"""Batch jobs that take input and output locations and combine several operators."""
