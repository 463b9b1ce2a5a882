"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function over DataFrames that works on any
table with the columns it names, and beside it the report that applies the
operator to a folder of tables.
"""
