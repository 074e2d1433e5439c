"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from lakegate.sources.writers import store, stored

__all__ = ["store", "stored"]
