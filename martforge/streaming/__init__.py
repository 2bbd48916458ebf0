"""Maintained rollups, including the Structured Streaming form."""
