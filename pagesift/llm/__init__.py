"""Operators that prepare a text corpus for training language models.

They work on tables of documents (``doc_id``, ``text``), vectors (``vec_id``, ``embedding``) and
chat turns. Nothing else in the library depends on this subpackage.
"""
