"""Intermediate tables in the cluster's shared folder, and names for working columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardlake.sources.tables import store, working_tables

__all__ = ["free_name", "store", "working_tables"]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if a column of ``df`` is already called that."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
