"""Corpus preparation for language model training: archiving, scanning, filtering, deduplication and tokenisation.

Operators take and return DataFrames. Documents need a `text` column, plus an integer `doc_id` when the output
references individual documents. Nothing else in the library depends on this package.
"""
