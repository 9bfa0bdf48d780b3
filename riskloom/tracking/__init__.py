"""Experiment tracking: run logging, and analysis of run logs and metric records."""
