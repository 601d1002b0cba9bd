"""Operators that turn raw text into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Every operator processes the full
text, treats null text as empty and ignores all other columns, regardless of name. Nothing else in the
library depends on this package.
"""
