"""Preparing text corpora for language-model training.

Each module holds one operator that works on DataFrames and keeps its own
general interface; `queries` applies them to the standard corpus tables.
Nothing outside this subpackage imports it.
"""
