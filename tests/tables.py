"""Write small made-up tables with the declared schemas for edge-case tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from lodestar.sources.tables import SCHEMAS

T0 = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def write_tables(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each table (rows in schema order) to a new folder; tables not
    given are written empty. Returns the folder."""
    root = tempfile.mkdtemp(prefix="lodestar-tables-")
    for name, schema in SCHEMAS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def vec(*head: float, dim: int = 32) -> list[float]:
    return list(head) + [0.0] * (dim - len(head))
