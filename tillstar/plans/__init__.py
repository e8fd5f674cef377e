"""Batch jobs that compose operators to read, transform and write data."""
