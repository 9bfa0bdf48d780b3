"""Helpers for building scalar Spark SQL expressions.

Each helper takes and returns SQL strings. The jobs apply them to dozens of columns at once, and one parsed
expression per column is much cheaper to build than a tree of `Column` calls.
"""
