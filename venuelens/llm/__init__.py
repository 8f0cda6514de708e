"""Preparation of training text: cleaning, deduplication, scoring and packing.

Every operator takes and returns DataFrames and works on whole tables. Nothing
outside this subpackage depends on it.
"""
