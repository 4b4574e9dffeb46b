"""Operators that prepare a text corpus for language-model training: filtering, deduplication, encoding, packing.

Each module holds one operator that takes a DataFrame of texts and explicit parameters. `queries` applies them to a
folder of stored tables. Nothing else in the library imports this subpackage.
"""
