"""Batch jobs. Each job composes operators and commits its tables to a store atomically."""
