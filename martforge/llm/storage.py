"""Storing intermediate tables, so that later steps read them and a lost executor costs one task."""

from martforge.session import stored

__all__ = ["stored"]
