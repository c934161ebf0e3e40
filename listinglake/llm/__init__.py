"""Operators that turn raw text, pages and dialogues into training data for language models.

Nothing else in the library imports this package. Documents are DataFrames with an integer
``doc_id`` and a ``text`` column. Operators select only the columns they need, so extra columns
never collide with their internal ones. Filter operators preserve all input columns.
"""
