"""Whole jobs: feature-table assembly, model training, scoring and metrics."""
