"""Operators that prepare text for language-model training: filtering, deduplication, mixing, formatting.

Each module holds one operator that takes and returns DataFrames, and beside it the job that applies
it to the ``documents``, ``benchmark``, ``labels`` or ``conversations`` table of a folder.
"""
