"""Operators that turn a corpus into training data for language models.

Text operators read the columns ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``.
Nothing else in the library depends on this subpackage.
"""
