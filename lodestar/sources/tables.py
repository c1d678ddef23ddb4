"""Declared schemas of the input tables and their readers.

Every table is read with an explicit ``StructType`` so that no job depends on
schema inference and so that Parquet column pruning and filter pushdown work
from the declared columns onward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CARD = T.StructType(
    [
        T.StructField(name, T.StringType(), True)
        for name in (
            "title",
            "track_name",
            "desc",
            "overview",
            "artist",
            "img",
            "poster",
            "image_url",
            "url",
        )
    ]
)

VECTOR = T.ArrayType(T.FloatType(), True)

SCHEMAS: dict[str, T.StructType] = {
    "tracks": T.StructType(
        [
            T.StructField("item_id", T.LongType(), False),
            T.StructField("track_name", T.StringType(), True),
            T.StructField("artist", T.StringType(), True),
            T.StructField("category", T.StringType(), True),
            T.StructField("overview", T.StringType(), True),
            T.StructField("img", T.StringType(), True),
            T.StructField("url", T.StringType(), True),
            T.StructField("added_at", T.TimestampType(), False),
        ]
    ),
    "track_vectors": T.StructType(
        [
            T.StructField("item_id", T.LongType(), False),
            T.StructField("embedding", VECTOR, True),
            T.StructField("built_at", T.TimestampType(), False),
        ]
    ),
    "track_updates": T.StructType(
        [
            T.StructField("update_id", T.LongType(), False),
            T.StructField("item_id", T.LongType(), False),
            T.StructField("changed_at", T.TimestampType(), False),
            T.StructField("op", T.StringType(), False),
            T.StructField("track_name", T.StringType(), True),
            T.StructField("artist", T.StringType(), True),
            T.StructField("category", T.StringType(), True),
            T.StructField("overview", T.StringType(), True),
        ]
    ),
    "requests": T.StructType(
        [
            T.StructField("query_id", T.LongType(), False),
            T.StructField("user_id", T.LongType(), False),
            T.StructField("conv_id", T.LongType(), False),
            T.StructField("ts", T.TimestampType(), False),
            T.StructField("received_at", T.TimestampType(), False),
            T.StructField("body", T.StringType(), False),
        ]
    ),
    "query_vectors": T.StructType(
        [
            T.StructField("query_id", T.LongType(), False),
            T.StructField("embedding", VECTOR, True),
            T.StructField("encoded_at", T.TimestampType(), False),
        ]
    ),
    "messages": T.StructType(
        [
            T.StructField("conv_id", T.LongType(), False),
            T.StructField("seq", T.LongType(), False),
            T.StructField("user_id", T.LongType(), False),
            T.StructField("ts", T.TimestampType(), False),
            T.StructField("type", T.StringType(), False),
            T.StructField("text", T.StringType(), True),
            T.StructField("category", T.StringType(), True),
            T.StructField("items", T.ArrayType(CARD, True), True),
        ]
    ),
    "ui_events": T.StructType(
        [
            T.StructField("event_id", T.LongType(), False),
            T.StructField("user_id", T.LongType(), False),
            T.StructField("ts", T.TimestampType(), False),
            T.StructField("received_at", T.TimestampType(), False),
            T.StructField("action", T.StringType(), False),
            T.StructField("conv_id", T.LongType(), True),
            T.StructField("query_id", T.LongType(), True),
            T.StructField("item_id", T.LongType(), True),
            T.StructField("rank", T.IntegerType(), True),
            T.StructField("client", T.StringType(), False),
        ]
    ),
    "card_views": T.StructType(
        [
            T.StructField("view_id", T.LongType(), False),
            T.StructField("query_id", T.LongType(), False),
            T.StructField("item_id", T.LongType(), True),
            T.StructField("rank", T.IntegerType(), False),
            T.StructField("shown_at", T.TimestampType(), False),
        ]
    ),
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the table folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
