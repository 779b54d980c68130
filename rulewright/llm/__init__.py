"""Corpus preparation for language-model training: extraction, filtering, deduplication, tokenization, sharding.

Operators take and return DataFrames. Unless documented otherwise, an operator preserves all input
rows and columns, overwrites input columns that share a name with an output column, treats null text
as empty, processes texts of any length without truncation, and returns empty output for empty input.
"""
