"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to DataFrames that reads
its columns by name and keeps every other column of its input. `queries` applies the
operators to the stored `documents`, `pages` and `conversations` tables.
"""
