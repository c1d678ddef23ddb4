"""Approximate and learned jobs meet their stated error and quality floors."""

import os

import pandas as pd
from pyspark.sql import functions as F

from lodestar.functions.time import utc_day
from lodestar.operators.telemetry import engagements
from lodestar.plans import telemetry
from lodestar.sources.catalog import Tables


def _recall(exact, got, key):
    m = exact.merge(got, on=[key, "item"], how="left", indicator=True)
    return (m["_merge"] == "both").groupby(m[key]).mean().mean()


def test_daily_active_users_within_five_percent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = telemetry.approx_daily_active_users(spark, root)
    ev = Tables(spark, root).ui_events
    exact = ev.groupBy(utc_day("ts").alias("day"), "client").agg(F.countDistinct("user_id").alias("n"))
    j = est.join(exact, ["day", "client"]).collect()
    assert j and all(abs(r.users - r.n) <= 0.05 * r.n for r in j)


def test_heavy_hitters_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    est = telemetry.approx_trending_items(spark, root).toPandas()
    e = engagements(Tables(spark, root).ui_events).select(utc_day("ts").alias("day"), "item_id")
    true = e.groupBy("day", "item_id").count().toPandas()
    n = true.groupby("day")["count"].transform("sum")
    true = true.assign(share=true["count"] / n, n=n)
    merged = true.merge(est, on=["day", "item_id"], how="left")
    assert merged[merged.share >= 0.01].estimate.notna().all()
    assert merged[merged.share < 0.005].estimate.isna().all()
    hit = merged.dropna(subset=["estimate"])
    assert ((hit["count"] - hit.estimate).abs() <= 0.001 * hit.n).all()
