"""Text corpus preprocessing for language model training.

Document operators read the columns ``doc_id`` (an integer) and ``text``, plus ``lang`` where documented. They ignore
all other columns, regardless of name. Null text is treated as empty, and input text is never truncated.
"""
