"""Preparation of language-model training text: filters, deduplication, tokens, shards, search.

Every module holds one operator with a general interface over any table of
documents (or vectors, or archive records), and a thin query that applies it to
the tables of a data folder.  Nothing else in the library imports this package.
"""
