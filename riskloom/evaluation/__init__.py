"""Evaluation of scores against labels, for any number of runs at once.

The functions take DataFrames with `run_id`, `defaulted` and `score` columns. A row is usable if its label is 0 or 1
and its score is finite. Duplicate rows are counted separately.
"""
