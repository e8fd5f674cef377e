"""Build a validated star schema and reports from raw retail order extracts and feeds."""

__version__ = "0.1.0"
