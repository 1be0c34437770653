"""Batch jobs. Each has one entry point that takes input and output locations."""
