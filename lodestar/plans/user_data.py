"""Everything that the logs hold about a user, for users who ask for their data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import scratch_path
from lodestar.sources.catalog import Tables

#: Folders into which the users are dealt.
PARTS = 256
#: Time and identity of each table's records.
SOURCES = {
    "requests": ("ts", ["query_id"]), "query_vectors": ("encoded_at", ["query_id"]), "messages": ("ts", ["conv_id", "seq"]),
    "ui_events": ("ts", ["event_id"]), "card_views": ("shown_at", ["view_id"]),
}
JSON = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def user_records(spark: SparkSession, root: str) -> DataFrame:
    """One row for each record of the five logs, as a JSON object, with its user."""
    t = Tables(spark, root)
    owners = t.requests.select("query_id", F.col("user_id").alias("owner")).dropDuplicates(["query_id"])

    def records(name: str) -> DataFrame:
        at, key = SOURCES[name]
        table = t.read(name)
        rows = table.dropDuplicates(key).select(
            F.col("user_id" if "user_id" in table.columns else "query_id").alias("owned_by"), F.lit(name).alias("source"), F.col(key[0]).alias("id"),
            (F.col("seq") if "seq" in key else F.lit(None).cast("long")).alias("seq"), F.col(at).alias("at"), F.to_json(F.struct(*table.columns), JSON).alias("record"),
        )
        if "user_id" not in table.columns:
            rows = rows.join(owners, F.col("owned_by") == F.col("query_id"), "left").withColumn("owned_by", F.col("owner"))
        return rows.select(F.col("owned_by").alias("user_id"), "source", "id", "seq", "at", "record")

    first, *others = map(records, SOURCES)
    for rows in others:
        first = first.unionByName(rows)
    return first


def user_part(user: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(user), F.lit(PARTS)).cast("int")


def run_user_data_export(spark: SparkSession, root: str, out: str) -> None:
    """Write the records in ``PARTS`` folders by user, ordered by user within
    each file, so reading one user skips the others' folders and row groups.
    A user with very many records spreads over several files."""
    rows = user_records(spark, root).withColumn("part", user_part(F.col("user_id")))
    dealt = rows.repartition("part", F.pmod(F.xxhash64("source", "id", "seq"), F.lit(8)))
    dealt.sortWithinPartitions("part", "user_id", "at").write.mode("overwrite").partitionBy("part").parquet(out)


def records_of(spark: SparkSession, out: str, user: int) -> DataFrame:
    """The exported records of one user."""
    own = (F.col("part") == user_part(F.lit(user).cast("long"))) & (F.col("user_id") == user)
    return spark.read.parquet(out).filter(own).drop("part")


def user_data_export(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "user-data")
    run_user_data_export(spark, root, out)
    return spark.read.parquet(out).drop("part")
