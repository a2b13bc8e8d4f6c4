"""Shared column expressions."""

from claimsmith.functions import columns, licensing

__all__ = ["columns", "licensing"]
