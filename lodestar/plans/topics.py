"""Topics of requests, by what they ask for."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.vectors import DIMENSION, dot, is_all_zero, scale_to_unit
from lodestar.operators.clustering import assign_clusters, spherical_kmeans
from lodestar.operators.intake import parse_requests
from lodestar.operators.item_vectors import unit_query_vectors
from lodestar.operators.telemetry import engagements
from lodestar.session import cut_lineage, scratch_path
from lodestar.sources.catalog import Tables

FEWEST, MOST_TOPICS = 2, 50


def mean_vector(vector: str, size: int = DIMENSION) -> Column:
    return F.array(*[F.avg(F.get(vector, F.lit(i))) for i in range(size)])


def with_fit(placed: DataFrame) -> DataFrame:
    """``placed`` (``iid``, ``vec``, ``topic``) with ``fit`` and ``plain``:
    each vector's cosine with the mean of its topic and with that of all."""
    means = placed.groupBy("topic").agg(scale_to_unit(mean_vector("vec")).alias("topic_mean"))
    overall = placed.agg(scale_to_unit(mean_vector("vec")).alias("overall_mean"))
    # One row for each topic, and one for all.
    joined = placed.join(F.broadcast(means), "topic").join(F.broadcast(overall))
    return joined.withColumns({"fit": dot("vec", "topic_mean"), "plain": dot("vec", "overall_mean")}).drop("topic_mean", "overall_mean")


def find_topics(vectors: DataFrame, gain: float = 0.1) -> DataFrame:
    """``iid``, ``vec``, ``topic`` and ``fit`` of unit vectors (``iid``, ``vec``).

    Starts with few topics. While the mean cosine with the own topic is less
    than ``gain`` above that with all vectors, the looser half of the topics is
    split: the vector that fits worst begins a topic of its own, and all
    vectors are dealt out anew. It ends at ``MOST_TOPICS`` at the latest.
    """
    vectors = cut_lineage(vectors)
    centroids, _ = spherical_kmeans(vectors, FEWEST)
    while True:
        placed = vectors.join(assign_clusters(vectors, centroids).withColumnRenamed("cluster", "topic"), "iid")
        fitted = cut_lineage(with_fit(placed))
        topics = fitted.groupBy("topic").agg(
            F.count("*").alias("n"), F.sum("fit").alias("fit"), F.sum("plain").alias("plain"), F.min(F.struct("fit", "iid", "vec")).alias("worst")
        ).orderBy("topic").collect()
        rows = sum(t.n for t in topics)
        reached = sum(t.fit - t.plain for t in topics) >= gain * rows
        loose = sorted((t for t in topics if t.worst.fit < 1 - 1e-9), key=lambda t: t.fit / t.n)
        split = loose[: min(-(-len(topics) // 2), MOST_TOPICS - len(topics))]
        if reached or not split:
            numbers = F.create_map(*[F.lit(x) for number, t in enumerate(topics) for x in (t.topic, number)]) if topics else F.lit(None)
            return fitted.withColumn("topic", numbers[F.col("topic")]).drop("plain")
        kept = [centroids[t.topic] for t in topics]
        centroids, _ = spherical_kmeans(vectors, start=np.array(kept + [t.worst.vec for t in split]))


def run_request_topics(spark: SparkSession, root: str, out: str) -> None:
    """Write ``out/requests`` (each request's topic, and whether it is the
    typical one) and ``out/report``: per topic its requests, users, the text of
    the typical request, and the share of requests that led to an open or like."""
    t = Tables(spark, root)
    valid = parse_requests(t.requests).filter("valid")
    usable = unit_query_vectors(t.query_vectors.filter(~F.coalesce(is_all_zero("embedding"), F.lit(False))))
    # Vectors that differ in length only become equal.
    same = F.transform("embedding", lambda x: F.round(x, 9))
    vectors = usable.join(valid.select("query_id"), "query_id", "left_semi").select(F.col("query_id").alias("iid"), same.alias("vec"))
    found = find_topics(vectors).select(F.col("iid").alias("query_id"), "topic", F.round("fit", 6).alias("fit"))
    typical = found.groupBy("topic").agg(F.min(F.struct(-F.col("fit"), "query_id"))["query_id"].alias("typical_id"))
    marked = found.join(F.broadcast(typical), "topic").select("query_id", "topic", (F.col("query_id") == F.col("typical_id")).alias("typical"))
    marked.write.mode("overwrite").parquet(f"{out}/requests")

    topics = spark.read.parquet(f"{out}/requests")
    engaged = engagements(t.ui_events).select("query_id").distinct().withColumn("engaged", F.lit(1))
    report = topics.join(valid.select("query_id", "user_id", "text"), "query_id").join(engaged, "query_id", "left").groupBy("topic").agg(
        F.count("*").alias("requests"), F.countDistinct("user_id").alias("users"),
        F.max(F.when(F.col("typical"), F.col("text"))).alias("text"), (F.count("engaged") / F.count("*")).alias("engaged_share"),
    )
    report.write.mode("overwrite").parquet(f"{out}/report")


def request_topics(spark: SparkSession, root: str) -> DataFrame:
    """The topic of every request, with the report in the work folder."""
    out = scratch_path(spark, "topics")
    run_request_topics(spark, root, out)
    return spark.read.parquet(f"{out}/requests")
