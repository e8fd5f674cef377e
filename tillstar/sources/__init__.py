"""Readers and writers for the raw zone, the processed zone, the warehouse and scratch space."""
