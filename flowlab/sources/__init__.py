"""Readers: prepared tables by name and folders of CSV capture exports."""

from flowlab.sources.tables import read_table

__all__ = ["read_table"]
