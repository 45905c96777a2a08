"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (``doc_id``, ``text`` and, where
it needs them, ``lang`` and ``source``) and ignores any other column.
"""
