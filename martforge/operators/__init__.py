"""Relational, storage, incremental-load and check operators."""
