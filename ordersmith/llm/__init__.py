"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames: filtering urls, scoring and
filtering documents, finding copies and leaked test items, formatting
dialogues, searching vectors, sharding and tokenizing. ``queries`` applies
each operator to the tables of a folder.
"""
