"""Index-side jobs: request intake, vector tables, checks and the serving
snapshot. The ``run_*`` functions write their tables to the folders given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodestar.operators import item_vectors as iv
from lodestar.operators.intake import parse_requests
from lodestar.sources.catalog import Tables


def request_intake(spark: SparkSession, root: str) -> DataFrame:
    """Typed requests with effective k, ``valid`` and ``reason``."""
    return parse_requests(Tables(spark, root).requests)


def run_request_intake(spark: SparkSession, root: str, out: str, quarantine: str) -> None:
    """Write valid requests to ``out`` and invalid ones, with reason, to
    ``quarantine``."""
    intake = parse_requests(Tables(spark, root).requests)
    intake.filter("valid").write.mode("overwrite").parquet(out)
    intake.filter("not valid").write.mode("overwrite").parquet(quarantine)


def clean_item_vectors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return iv.clean_item_vectors(t.tracks, t.track_vectors)


def run_clean_item_vectors(spark: SparkSession, root: str, out: str) -> None:
    clean_item_vectors(spark, root).write.mode("overwrite").parquet(out)


def unit_query_vectors(spark: SparkSession, root: str) -> DataFrame:
    return iv.unit_query_vectors(Tables(spark, root).query_vectors)


def vector_alignment_report(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return iv.vector_alignment_report(t.tracks, t.track_vectors)


def serving_snapshot(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return iv.serving_snapshot(t.tracks, t.track_vectors)


def run_serving_snapshot(spark: SparkSession, root: str, out: str, report: str) -> None:
    """Write the serving table and, beside it, the alignment report of every
    item or vector that the serving table leaves out."""
    t = Tables(spark, root)
    iv.serving_snapshot(t.tracks, t.track_vectors).write.mode("overwrite").parquet(out)
    iv.vector_alignment_report(t.tracks, t.track_vectors).write.mode("overwrite").parquet(report)


def duplicate_item_vectors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return iv.duplicate_item_vectors(t.tracks, t.track_vectors)


def stale_query_vectors(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    valid = parse_requests(t.requests).filter("valid")
    return iv.stale_query_vectors(valid, t.query_vectors)
