"""How much items attract, apart from the positions at which they were shown.

An item high on the list is opened more often, whatever it is. So each opened
card is explained by two factors, the item's appeal and the position's
exposure, which are estimated together.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.session import cut_lineage


def next_exposures(exposures: dict, sums: list) -> tuple[dict, float]:
    """Better exposures, and by how much the logarithm of any has changed.

    ``sums`` has for each rank ``opened``, ``drawn`` (appeals of its cards) and
    ``drawn_twice`` (appeals, each divided by the item's expected opens + 1).
    First every rank gets the exposure that explains its own opens. Then all
    move by one factor, a Newton step: an exposure twice as high with appeals
    half as high fits almost as well, and ranks one by one would get out of
    that very slowly.
    """
    used = [s for s in sums if s["opened"]]
    if not used:
        return exposures, 0.0
    own = {s["rank"]: math.log(s["opened"] / s["drawn"] / exposures[s["rank"]]) for s in used}
    surplus = sum(exposures[s["rank"]] * s["drawn"] - s["opened"] for s in used)
    bend = {s["rank"]: exposures[s["rank"]] * s["drawn_twice"] for s in used}
    common = -(surplus + sum(own[r] * bend[r] for r in own)) / sum(bend.values())
    steps = {r: step + min(1.0, max(-1.0, common)) for r, step in own.items()}
    return exposures | {r: exposures[r] * math.exp(step) for r, step in steps.items()}, max(map(abs, steps.values()))


def appeals(cards: DataFrame, tolerance: float = 1e-6) -> DataFrame:
    """``item_id, shown, opened, expected, appeal`` from shown cards.

    ``cards`` has ``item_id``, ``rank`` and a boolean ``opened``, one row a
    card. ``expected`` sums up the exposures of the ranks where the item was
    shown, and ``appeal`` is (opened + 1) / (expected + 1), so that an item
    shown once is neither worthless nor a hit. A rank's exposure is its opened
    cards divided by the appeals of all its cards. The mean appeal is 1.

    Cards are counted by item and rank once; each round reads these counts and
    brings one row a rank to the driver.
    """
    counted = cards.groupBy("item_id", "rank").agg(F.count("*").alias("shown"), F.count_if("opened").alias("opened"))
    cells = cut_lineage(counted.repartition("item_id"))
    start = cells.groupBy("rank").agg(F.sum("shown").alias("shown"), F.sum("opened").alias("opened")).collect()
    exposures, moved = {r["rank"]: r["opened"] / r["shown"] for r in start}, math.inf
    item = Window.partitionBy("item_id")

    def explained() -> DataFrame:
        known = cells.sparkSession.createDataFrame(list(exposures.items()), "rank int, exposure double")
        expected = F.sum(F.col("shown") * F.col("exposure")).over(item)
        drawn = (F.sum("opened").over(item) + 1) / (F.col("expected") + 1)
        return cells.join(known, "rank").withColumn("expected", expected).withColumn("appeal", drawn)

    while exposures and moved > tolerance:
        sums = explained().groupBy("rank").agg(
            F.sum("opened").alias("opened"), F.sum(F.col("shown") * F.col("appeal")).alias("drawn"),
            F.sum(F.col("shown") * F.col("appeal") / (F.col("expected") + 1)).alias("drawn_twice"),
        )
        exposures, moved = next_exposures(exposures, sums.collect())
    return explained().groupBy("item_id").agg(
        F.sum("shown").alias("shown"), F.sum("opened").alias("opened"), F.first("expected").alias("expected"), F.first("appeal").alias("appeal")
    )
