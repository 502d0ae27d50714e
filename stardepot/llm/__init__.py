"""Operators that prepare text corpora for language-model training.

Each module holds one operator and the job that applies it to the landed
tables. The rest of the library does not depend on this package.
"""
