"""Operators that prepare text, pages, conversations and embeddings as training data for language models.

Nothing else in the library depends on this package. See ``README.md`` in this directory for usage.
"""
