"""Preparation of text corpora for training: cleaning, deduplication, encoding, sharding.

Every operator takes and returns DataFrames.  ``queries`` applies each of them
with production parameters to the tables of one folder.  Nothing outside this
subpackage imports it.
"""
