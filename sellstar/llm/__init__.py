"""Operators that prepare text corpora for language-model training.

Each module holds one operator as DataFrame -> DataFrame functions with plain
parameters; ``queries`` applies each of them to the tables of a folder.
"""
