"""Operators for preparing text corpora as training data.

Each module holds one operator with a general interface; ``queries`` applies
them to the tables of a corpus folder. Nothing else in the library imports
this subpackage.
"""
