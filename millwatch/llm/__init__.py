"""Operators that turn a text corpus into training data for language models.

All operators follow the same conventions. Null text is treated as an empty string. Every input row is a document, even
if its `doc_id` is null or duplicated. Extra input columns never collide with an operator's internal columns: reports
omit them, and functions that return documents pass them through unchanged. Empty input produces an empty result with
the usual schema.
"""
