"""Catalogue jobs: current and as-of catalogue, change summaries, checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.category import is_mapped_category
from lodestar.functions.time import utc_day
from lodestar.operators import catalog as C
from lodestar.operators.item_vectors import latest_usable_vectors
from lodestar.sources.catalog import Tables

WHITE = r"\p{IsWhite_Space}"
OVERVIEW_LIMIT = 10_000
AS_OF = dt.datetime(2026, 11, 15, tzinfo=dt.timezone.utc)


def catalog_current(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return C.current_catalog(t.tracks, t.track_updates)


def catalog_as_of(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """The catalogue as it stood at ``as_of`` (inclusive)."""
    t = Tables(spark, root)
    return C.current_catalog(t.tracks, t.track_updates, as_of)


def run_catalog_current(spark: SparkSession, root: str, catalog_table: str) -> None:
    """Write the merged catalogue; rerunning with the same feed writes the
    same table because repeated updates count once."""
    catalog_current(spark, root).write.mode("overwrite").parquet(catalog_table)


def catalog_change_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: upserts, deletes, distinct items and new items."""
    t = Tables(spark, root)
    u = C.distinct_updates(t.track_updates).withColumn("day", utc_day("changed_at"))
    daily = u.groupBy("day").agg(
        F.count(F.when(F.col("op") == "upsert", True)).alias("upserts"),
        F.count(F.when(F.col("op") == "delete", True)).alias("deletes"),
        F.countDistinct("item_id").alias("items"),
    )
    new = (
        u.join(t.tracks.select("item_id"), "item_id", "left_anti")
        .groupBy("item_id")
        .agg(F.min_by("day", F.struct("changed_at", "update_id")).alias("day"))
        .groupBy("day")
        .agg(F.count("*").alias("new_items"))
    )
    return daily.join(new, "day", "left").select(
        "day", "upserts", "deletes", "items", F.coalesce("new_items", F.lit(0)).alias("new_items")
    )


def _issue(label: str, cond, value):
    return F.when(cond, F.struct(F.lit(label).alias("issue"), value.cast("string").alias("value")))


def catalog_validation(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows with display problems, one row per (item, issue)."""
    tr = Tables(spark, root).tracks
    name = F.col("track_name")
    blank = name.rlike(f"^{WHITE}*$")
    padded = ~blank & name.rlike(f"^{WHITE}|{WHITE}$")
    cat = F.col("category")
    issues = F.array(
        _issue("title_null", name.isNull(), F.lit(None)),
        _issue("title_blank", name.isNotNull() & blank, name),
        _issue("title_padded", name.isNotNull() & padded, name),
        _issue(
            "category_unmapped",
            cat.isNotNull() & (cat != "") & ~is_mapped_category(cat),
            cat,
        ),
        _issue("overview_long", F.length("overview") > OVERVIEW_LIMIT, F.col("overview")),
    )
    return (
        tr.select("item_id", F.explode(F.filter(issues, lambda x: x.isNotNull())).alias("i"))
        .select("item_id", "i.issue", "i.value")
    )


def run_catalog_validation(spark: SparkSession, root: str, report: str) -> None:
    catalog_validation(spark, root).write.mode("overwrite").parquet(report)


def stale_item_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Current items whose vector is missing or built before their last change."""
    t = Tables(spark, root)
    current = C.current_catalog(t.tracks, t.track_updates).select("item_id", "updated_at")
    vec = latest_usable_vectors(current, t.track_vectors).select("item_id", "built_at")
    j = current.join(vec, "item_id", "left")
    reason = (
        F.when(F.col("built_at").isNull(), F.lit("no_vector"))
        .when(F.col("updated_at") > F.col("built_at"), F.lit("changed_after_build"))
    )
    return j.select("item_id", reason.alias("reason"), "updated_at", "built_at").filter(
        F.col("reason").isNotNull()
    )
