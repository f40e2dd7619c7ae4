"""Operators that prepare text and embeddings for training language models.

Documents are rows with a long ``doc_id`` and a string ``text``. Nothing else in the library imports this package.
"""
