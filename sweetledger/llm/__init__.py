"""Preparing text for language-model training: filtering, deduplication, mixing and packing.

Every module holds one operator with a general interface and, at its end, the query that
applies it to a folder of tables. Nothing outside this package imports it.
"""
