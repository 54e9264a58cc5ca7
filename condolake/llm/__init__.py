"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Operators that return their
input rows preserve all input columns, except that an added column overwrites an input column
of the same name. Nothing else in the library depends on this package.
"""
