"""Item and query vectors: choice of the scoring vector, unit scaling, checks.

The offline encoder may write several rows per item (rebuilds), rows for
items that left the catalogue, and broken rows (null, wrong length, NaN or
infinity, all zeros). These operators pick one vector per catalogue item and
report every item or vector that cannot be scored.

All choices are aggregations keyed by ``item_id`` (``max_by`` on
``built_at``), which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.functions.category import canonical_group
from lodestar.functions.vectors import (
    DIMENSION,
    all_finite,
    is_all_zero,
    l2_norm,
    scale_to_unit,
    usable_vector,
)

UNIT_TOLERANCE = 0.001


def latest_usable_vectors(
    tracks: DataFrame, track_vectors: DataFrame, *, nonzero: bool = False, dim: int = DIMENSION
) -> DataFrame:
    """Per catalogue item, its usable vector row with the latest ``built_at``.

    Usable: non-null, exactly ``dim`` finite elements (and not all zeros when
    ``nonzero``). Items that are not in ``tracks`` are dropped by a semi join.
    Returns ``item_id, embedding (array<float>), built_at``.
    """
    ok = usable_vector("embedding", dim)
    if nonzero:
        ok = ok & ~is_all_zero("embedding")
    latest = (
        track_vectors.filter(ok)
        .groupBy("item_id")
        .agg(
            F.max_by("embedding", "built_at").alias("embedding"),
            F.max("built_at").alias("built_at"),
        )
    )
    return latest.join(tracks.select("item_id"), "item_id", "left_semi")


def unit_item_vectors(
    tracks: DataFrame, track_vectors: DataFrame, *, nonzero: bool = False
) -> DataFrame:
    """``item_id, unit (array<double>), norm`` for every scorable item."""
    v = latest_usable_vectors(tracks, track_vectors, nonzero=nonzero)
    return v.select(
        "item_id",
        scale_to_unit("embedding").alias("unit"),
        l2_norm("embedding").alias("norm"),
        "built_at",
    )


def clean_item_vectors(tracks: DataFrame, track_vectors: DataFrame) -> DataFrame:
    """Scoring-ready vectors: one unit-length, non-zero vector per item."""
    v = latest_usable_vectors(tracks, track_vectors, nonzero=True)
    norm = l2_norm("embedding")
    return v.select(
        "item_id",
        scale_to_unit("embedding").alias("embedding"),
        norm.alias("norm"),
        "built_at",
    )


def usable_query_vectors(query_vectors: DataFrame) -> DataFrame:
    """Rows with a usable query vector. Repeated rows of one ``query_id`` are
    copies and are reduced to one."""
    return query_vectors.filter(usable_vector("embedding")).dropDuplicates(["query_id"])


def unit_query_vectors(query_vectors: DataFrame) -> DataFrame:
    """``query_id, embedding (unit, double), norm`` for usable query vectors.

    Zero vectors stay all zeros.
    """
    norm = l2_norm("embedding")
    return usable_query_vectors(query_vectors).select(
        "query_id",
        scale_to_unit("embedding").alias("embedding"),
        norm.alias("norm"),
    )


def vector_alignment_report(tracks: DataFrame, track_vectors: DataFrame) -> DataFrame:
    """Every catalogue item or vector row that cannot be scored, with a reason.

    Reasons: ``no_vector``, ``unknown_item``, and, judged on the item's latest
    row only, ``null_vector``, ``wrong_length``, ``non_finite``,
    ``zero_vector``, ``not_unit`` (norm off 1 by more than 0.001).
    """
    latest = track_vectors.groupBy("item_id").agg(
        F.max_by("embedding", "built_at").alias("embedding")
    )
    items = tracks.select("item_id", F.lit(True).alias("_in_tracks"))
    joined = items.join(latest.withColumn("_has_row", F.lit(True)), "item_id", "full_outer")
    emb = F.col("embedding")
    n = F.size(emb)
    reason = (
        F.when(F.col("_has_row").isNull(), F.lit("no_vector"))
        .when(F.col("_in_tracks").isNull(), F.lit("unknown_item"))
        .when(emb.isNull(), F.lit("null_vector"))
        .when(n != F.lit(DIMENSION), F.lit("wrong_length"))
        .when(~all_finite(emb), F.lit("non_finite"))
        .when(is_all_zero(emb), F.lit("zero_vector"))
        .when(F.abs(l2_norm(emb) - F.lit(1.0)) > F.lit(UNIT_TOLERANCE), F.lit("not_unit"))
    )
    length = F.when(
        F.col("_has_row").isNotNull() & F.col("_in_tracks").isNotNull() & emb.isNotNull(), n
    )
    return (
        joined.select("item_id", reason.alias("reason"), length.cast("int").alias("length"))
        .filter(F.col("reason").isNotNull())
    )


def serving_snapshot(tracks: DataFrame, track_vectors: DataFrame) -> DataFrame:
    """Scorable items with title, category group and unit vector."""
    v = clean_item_vectors(tracks, track_vectors)
    return v.join(tracks.select("item_id", "track_name", "category"), "item_id").select(
        "item_id",
        "track_name",
        canonical_group("category").alias("category"),
        F.col("embedding").alias("unit"),
    )


def duplicate_item_vectors(tracks: DataFrame, track_vectors: DataFrame) -> DataFrame:
    """Groups of two or more items whose scoring vectors are element-wise equal."""
    v = latest_usable_vectors(tracks, track_vectors, nonzero=True)
    groups = (
        v.groupBy(F.xxhash64("embedding").alias("_h"), "embedding")
        .agg(F.array_sort(F.collect_list("item_id")).alias("items"))
        .filter(F.size("items") >= 2)
    )
    return groups.select(
        F.col("items")[0].alias("first_item"),
        "items",
        F.size("items").alias("size"),
    )


def stale_query_vectors(valid: DataFrame, query_vectors: DataFrame) -> DataFrame:
    """Valid requests whose query vector is missing or unusable, with the reason."""
    qv = query_vectors.dropDuplicates(["query_id"]).select(
        "query_id", "embedding", F.lit(True).alias("_has_row")
    )
    emb = F.col("embedding")
    reason = (
        F.when(F.col("_has_row").isNull(), F.lit("missing"))
        .when(emb.isNull(), F.lit("null_vector"))
        .when(F.size(emb) != F.lit(DIMENSION), F.lit("wrong_length"))
        .when(~all_finite(emb), F.lit("non_finite"))
    )
    return (
        valid.select("query_id", "text")
        .join(qv, "query_id", "left")
        .select("query_id", "text", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )
