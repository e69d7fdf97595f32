"""Operations for preparing text corpora for language-model training.

Each module holds one operation: a function on DataFrames with its own
parameters, and an entry point of (spark, tables_dir) that applies it to whole
tables. Nothing else in the library imports this package.
"""
