"""Text corpus preparation for language model training.

Each operator takes and returns DataFrames; `jobs` applies them to the tables in a data directory.
Nothing else in the library depends on this package.
"""
