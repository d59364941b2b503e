"""Text corpus preparation for language model training.

The operators take and return DataFrames; `queries` applies them to a directory of input tables.
Nothing else in the library depends on this package.
"""
