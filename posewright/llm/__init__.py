"""Operators that turn a raw text corpus into training data for language models.

Text operators read the columns ``doc_id`` (an integer) and ``text``; vector operators read ``vec_id`` and
``embedding``. Other columns, regardless of their names, are either ignored or passed through unchanged.
``queries`` applies each operator to a directory of Parquet tables. Nothing outside this package imports it.
"""
