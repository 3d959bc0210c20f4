"""Operators that prepare text and embeddings for training language models.

They depend on the rest of the library, which never imports them. Each takes the names of its input
columns and ignores all other columns, regardless of name. Where input columns are passed through,
an output column overwrites an input column of the same name.
"""
