"""Analytical queries over the star schema.

Inputs are warehouse tables with unique keys. IDs and text are compared exactly, and nulls form a separate
group. Facts are pre-aggregated by customer or product before joining to that dimension, which avoids skew
from hot keys such as guest accounts and best sellers.
"""
