"""Text corpus preprocessing for language model training.

Operators read the ``doc_id`` and ``text`` columns, plus any columns named in their arguments. Other
columns are never read, so they cannot collide with internal column names. Null text is treated as
empty, text is never truncated, and empty input produces empty output.
"""
