"""Readers and writers: input tables, raw and processed CSV, JSON metrics records and stored results."""
