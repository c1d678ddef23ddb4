"""Lazy access to the tables of one table folder."""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodestar.session import ship_package
from lodestar.sources.tables import read_table


class Tables:
    """The input tables of one folder, each read once with its schema."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._rows: dict[str, int] = {}
        ship_package(spark)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def rows(self, name: str) -> int:
        """Row count of a table (answered from Parquet footers), used as an
        upper bound when sizing blocks."""
        if name not in self._rows:
            self._rows[name] = getattr(self, name).count()
        return self._rows[name]

    def for_requests(self, requests: DataFrame) -> Tables:
        """The same tables with the query vectors of ``requests`` only, so that
        a small batch is sized by its own rows."""
        part = copy(self)
        part._rows = {name: n for name, n in self._rows.items() if name != "query_vectors"}
        part.query_vectors = self.query_vectors.join(requests.select("query_id"), "query_id", "left_semi")
        return part

    @cached_property
    def tracks(self) -> DataFrame:
        return self.read("tracks")

    @cached_property
    def track_vectors(self) -> DataFrame:
        return self.read("track_vectors")

    @cached_property
    def track_updates(self) -> DataFrame:
        return self.read("track_updates")

    @cached_property
    def requests(self) -> DataFrame:
        return self.read("requests")

    @cached_property
    def query_vectors(self) -> DataFrame:
        return self.read("query_vectors")

    @cached_property
    def messages(self) -> DataFrame:
        return self.read("messages")

    @cached_property
    def ui_events(self) -> DataFrame:
        return self.read("ui_events")

    @cached_property
    def card_views(self) -> DataFrame:
        return self.read("card_views")
