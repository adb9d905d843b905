"""Operators that prepare a text corpus for training language models.

Document rows have an integer ``doc_id`` and a ``text`` column; vector rows have an integer
``vec_id`` and an ``embedding`` column. Other columns never affect the results. When an operator
returns its input rows, any column it adds overwrites an existing column of the same name.
"""
