"""Scheduled batch recommendation that answers only new requests.

Each run reads the high-water mark of the last successful run, answers the
requests received after it and up to the run's cut-off, and appends their
response rows to the output table under the run's own partition. The new
high-water mark is stored only after the output is committed, so a run that
fails midway is simply repeated: the repeat overwrites its partition and
query ids answered by earlier runs are skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.time import utc_day
from lodestar.operators.intake import parse_requests
from lodestar.plans.recommend import responses
from lodestar.session import scratch_path
from lodestar.sources.catalog import Tables
from lodestar.streaming.microbatch import read_output, read_text, unseen, write_batch, write_text

RESPONSE_COLUMNS = ["query_id", "query", "k", "status", "recommendations"]


def run_once(
    spark: SparkSession, root: str, job: str, run_id: int, cutoff: dt.datetime, commit: bool = True
) -> None:
    """One scheduled run up to ``cutoff`` (inclusive). ``commit=False`` stops
    after the output is written and before the high-water mark is stored, as a
    run that fails at that point would."""
    out, quarantine, mark = f"{job}/responses", f"{job}/quarantine", f"{job}/_high_water_mark"
    t = Tables(spark, root)
    hwm = read_text(spark, mark)
    req = t.requests.filter(F.col("received_at") <= F.lit(cutoff))
    if hwm:
        req = req.filter(F.col("received_at") > F.lit(dt.datetime.fromisoformat(hwm)))
    intake = parse_requests(req).withColumn("day", utc_day("ts"))
    fresh = unseen(spark, intake, out, run_id, ["query_id"], "day")
    write_batch(responses(fresh, t.for_requests(fresh), kept=("day",)), out, run_id, ["day"])
    write_batch(fresh.filter("not valid"), quarantine, run_id, ["day"])
    if commit:
        write_text(spark, mark, cutoff.isoformat())


def incremental_batch_recommend(spark: SparkSession, root: str, runs: int = 4) -> DataFrame:
    """Cover the request log with ``runs`` scheduled runs and return the
    output. The second run is first cut short after writing its output (as a
    failed run), then repeated; the third is repeated after it succeeded."""
    job = scratch_path(spark, "incremental")
    bounds = Tables(spark, root).requests.agg(F.min("received_at"), F.max("received_at")).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return responses(parse_requests(Tables(spark, root).requests), Tables(spark, root))
    step = (hi - lo) / runs
    cutoffs = [lo + step * (i + 1) for i in range(runs - 1)] + [hi]
    for run_id, cutoff in enumerate(cutoffs):
        if run_id == 1:
            run_once(spark, root, job, run_id, cutoff, commit=False)
        run_once(spark, root, job, run_id, cutoff)
        if run_id == 2:
            run_once(spark, root, job, run_id, cutoff)
    return read_output(spark, f"{job}/responses", RESPONSE_COLUMNS)
