"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this package. Each module holds one
operator as DataFrame functions; ``queries`` applies them to a folder of tables.
"""
