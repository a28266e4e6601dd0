"""Readers and writers for sample tables, incoming CSV files, job outputs and model bundles."""
