"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. `jobs` applies each operator to the tables in
a data directory; `corpus` defines the null and duplicate handling shared by all operators.
"""
