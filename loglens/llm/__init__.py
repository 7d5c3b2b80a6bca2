"""Preparation of large text corpora: duplicates, extraction, scoring, packing.

Nothing else in the library imports this subpackage.
"""
