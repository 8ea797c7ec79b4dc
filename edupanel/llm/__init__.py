"""Corpus preparation for language-model training, one module per operator.

Every operator takes a DataFrame and returns one; the ``*_table`` functions
apply an operator to the corpus tables under a data folder.
"""
