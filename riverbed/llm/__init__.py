"""Preparing text for training language models: extraction, filtering, deduplication, scoring, packing.

Every operator takes and returns DataFrames and treats a null text as an empty one. Nothing else in the
library imports this package.
"""
