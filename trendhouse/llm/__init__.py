"""Preparation of training text: filtering, deduplication, formatting, tokenizing, packing and sharding.

Every operator takes and returns DataFrames. Their rules for odd input are in
the modules' docstrings; in all of them a missing text counts as an empty one.
"""
