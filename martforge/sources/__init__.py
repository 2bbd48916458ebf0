"""Readers for landed tables and source databases."""
