"""Operators that turn a raw text corpus into language-model training data.

Each module holds one operator: a function from DataFrame to DataFrame that
takes the names of the columns it reads. `jobs` holds the named jobs, which
take (spark, tables_dir) and apply the operators to whole document tables.
"""
