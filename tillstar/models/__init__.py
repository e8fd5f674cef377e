"""Models trained on warehouse data.

State that scales with the number of customers or products stays in tables. Fitted values are rounded at a scale far
below their precision, so Spark's nondeterministic floating-point summation order never affects a prediction.
"""
