"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with an integer `doc_id` and a `text`. Both are nullable, and duplicate rows are
allowed. Pass-through operators preserve all other columns, except that an added column overwrites
an input column of the same name. Empty input produces an empty result.
"""
