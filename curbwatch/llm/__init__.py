"""Operators that prepare text for training language models.

Every module holds one operator that takes and returns DataFrames: quality
rules, a quality classifier, near-duplicate and repeated-passage removal, URL
filters, token counts, token files, packing into training windows, piece
encoding and nearest-neighbour search.  ``queries`` applies them to a folder of
tables.
"""
