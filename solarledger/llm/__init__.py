"""Operators for preparing language-model training text: extraction, filtering, deduplication and mixing.

Each module holds one operator and the query that applies it to the tables of a folder.
"""
