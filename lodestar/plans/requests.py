"""Jobs over the server request log: usage, lateness, trends, admission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodestar.functions.text import strip_blank
from lodestar.functions.time import utc_day
from lodestar.operators import sequence as S
from lodestar.operators.admission import admit
from lodestar.operators.intake import parse_requests
from lodestar.sources.catalog import Tables

LATE_MICROS = 5 * 60 * 1_000_000


def daily_usage(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: requests, valid requests, users and conversations."""
    r = parse_requests(Tables(spark, root).requests)
    return r.groupBy(utc_day("ts").alias("day")).agg(
        F.count("*").alias("requests"),
        F.count(F.when(F.col("valid"), True)).alias("valid"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("conv_id").alias("conversations"),
    )


def late_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that reached the server more than five minutes after sending."""
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    r = Tables(spark, root).requests.filter(delay > F.lit(LATE_MICROS)).dropDuplicates(["query_id"])
    return r.select(
        "query_id", "user_id", "ts", "received_at", (delay / F.lit(1_000_000.0)).alias("delay_seconds")
    )


def trending_requests(spark: SparkSession, root: str, top: int = 20) -> DataFrame:
    """Per UTC day, the ``top`` request texts, ignoring case and outer space."""
    r = parse_requests(Tables(spark, root).requests).filter("valid")
    keyed = r.select(utc_day("ts").alias("day"), F.lower(strip_blank("text")).alias("key"), "user_id")
    counts = (
        keyed.filter(F.col("key") != "")
        .groupBy("day", "key")
        .agg(F.count("*").alias("requests"), F.countDistinct("user_id").alias("users"))
    )
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= top)
        .select("day", F.col("rank").cast("int"), "key", "requests", "users")
    )


def request_admission(spark: SparkSession, root: str) -> DataFrame:
    """Per distinct request: accepted under the 600 ms in-flight rule."""
    r = Tables(spark, root).requests.dropDuplicates(["query_id"])
    return admit(r).select("query_id", "user_id", "ts", "accepted")


def request_delay_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day of sending: requests, nearest-rank p50 and p95 of the
    delay from send to arrival in seconds, and requests later than 5 minutes.

    Equal delays are counted first and the nearest rank is found with a
    running count in one-second delay buckets, so no day's delays are
    gathered in one list or one task."""
    r = Tables(spark, root).requests.dropDuplicates(["query_id"])
    delay = (F.unix_micros("received_at") - F.unix_micros("ts")) / F.lit(1_000_000.0)
    counts = r.groupBy(utc_day("ts").alias("day"), delay.alias("delay")).agg(F.count("*").alias("n"))
    q = S.nearest_rank(counts, "day", "delay", "n", {"p50": 0.5, "p95": 0.95}, 1.0)
    late = counts.groupBy("day").agg(
        F.sum(F.when(F.col("delay") > 300.0, F.col("n")).otherwise(F.lit(0))).cast("long").alias("late")
    )
    return q.join(late, "day").select("day", F.col("total").alias("requests"), "p50", "p95", "late")
