"""Room for an operator's own columns beside any that a table may have."""

from __future__ import annotations

from pyspark.sql import DataFrame


def set_aside(table: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``table`` with all columns renamed to ``own_0``, ``own_1`` and so on, and the new name of each."""
    names = {c: f"own_{i}" for i, c in enumerate(table.columns)}
    return table.toDF(*names.values()), names
