"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface.  The named
queries over a folder of tables are in :mod:`cuvee.llm.queries`.
"""
