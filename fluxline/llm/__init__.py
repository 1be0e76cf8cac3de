"""Preparation of language-model training data: scoring, filtering, deduplication, mixing and packing of text.

Every operator takes and returns DataFrames.  The Python parts run inside
Spark tasks on Arrow batches, one bounded slice of rows at a time.
"""
