"""One-request-in-flight admission, as a per-user cool-down.

The client refuses to send while an earlier request is unanswered; on a log
this is a cool-down of ``busy`` after every *accepted* request: a request is
accepted when it comes at least ``busy`` after the user's last accepted one.
Because the state is the last accepted request (not the previous row), a
plain ``lag`` cannot decide it.

Parallel exact form, which also splits a user who sends without pause:

0. a request that comes at least ``busy`` after the user's previous request
   is always accepted (the last accepted one is no later than that previous
   request); it starts an independent *chain*. Chain numbers come from the
   bucketed sequence helpers, and chains of one request - nearly all of them
   - are decided without Python;
1. the requests of longer chains are cut into time segments of ``segment``
   length and every (chain, segment) is summarised on its own (grouped
   pandas). Entering
   a segment, the only thing that matters is which request is the first one
   at or after ``last accepted + busy``; that request lies in the segment's
   first ``busy`` of time (or is the first one after it). For each such
   possible first request the summary keeps the time of the last request the
   rule would then accept in the segment (the "exit");
2. one pass per chain over its segment summaries (one small row per
   segment) picks the actual entry of every segment;
3. each (chain, segment) marks its accepted requests from its entry.

Within a segment, ``next[i]`` is the first request at least ``busy`` after
request ``i``; the accepted requests from an entry ``j`` are ``j, next[j],
next[next[j]], ...``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.operators import sequence as S

BUSY_MICROS = 600_000
SEGMENT_MICROS = 60_000_000


def _ordered(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["_t", "query_id"], kind="stable").reset_index(drop=True)


def _next_index(t: np.ndarray, busy: int) -> np.ndarray:
    return np.searchsorted(t, t + busy, side="left")


def _summarise(busy: int, segment: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        t = pdf["_t"].to_numpy(dtype=np.int64)
        n = len(t)
        seg = int(pdf["_seg"].iloc[0])
        nxt = _next_index(t, busy)
        last = np.empty(n, dtype=np.int64)
        for i in range(n - 1, -1, -1):
            last[i] = i if nxt[i] >= n else last[nxt[i]]
        jmax = int(np.searchsorted(t, seg * segment + busy, side="left"))
        exits = [int(t[last[j]]) if j < n else -1 for j in range(jmax + 1)]
        return pd.DataFrame(
            {"user_id": [pdf["user_id"].iloc[0]], "_chain": [pdf["_chain"].iloc[0]], "_seg": [seg],
             "head": [t[:jmax].tolist()], "exits": [exits]}
        )

    return fn


def _entries(busy: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_seg", kind="stable")
        last = None
        chosen = []
        for head, exits in zip(pdf["head"], pdf["exits"]):
            head = np.asarray(head, dtype=np.int64)
            j = 0 if last is None else int(np.searchsorted(head, last + busy, side="left"))
            chosen.append(j)
            if exits[j] >= 0:
                last = int(exits[j])
        return pd.DataFrame(
            {"user_id": pdf["user_id"].to_numpy(), "_chain": pdf["_chain"].to_numpy(),
             "_seg": pdf["_seg"].to_numpy(), "_entry": chosen}
        )

    return fn


def _mark(busy: int):
    def fn(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = _ordered(pdf)
        t = pdf["_t"].to_numpy(dtype=np.int64)
        n = len(t)
        nxt = _next_index(t, busy)
        accepted = np.zeros(n, dtype=bool)
        i = int(pdf["_entry"].iloc[0])
        while i < n:
            accepted[i] = True
            i = int(nxt[i])
        return pd.DataFrame({"query_id": pdf["query_id"].to_numpy(), "accepted": accepted})

    return fn


def admit(requests: DataFrame, busy_micros: int = BUSY_MICROS, segment_micros: int = SEGMENT_MICROS) -> DataFrame:
    """``query_id, user_id, ts, accepted`` for distinct requests.

    Order per user: ``ts``, then ``query_id``.
    """
    if segment_micros < busy_micros:
        raise ValueError("segments must be at least as long as the busy interval")
    r = requests.select("query_id", "user_id", "ts", F.unix_micros("ts").alias("_t"))
    r = S.with_bucket(r, "ts")
    r = S.previous_value(r, ["user_id"], ["ts", "query_id"], "_t", "_prev_t")
    starts = F.col("_prev_t").isNull() | ((F.col("_t") - F.col("_prev_t")) >= F.lit(busy_micros))
    r = S.running_count(r, ["user_id"], ["ts", "query_id"], starts, "_chain")
    sizes = r.groupBy("user_id", "_chain").agg(F.count("*").alias("_size"))
    r = r.join(sizes, ["user_id", "_chain"])
    single = r.filter(F.col("_size") == 1).select("query_id", F.lit(True).alias("accepted"))
    rows = r.filter(F.col("_size") > 1).select(
        "query_id", "user_id", "_chain", "_t",
        F.floor(F.col("_t") / F.lit(segment_micros)).cast("long").alias("_seg"),
    )
    keys = ["user_id", "_chain"]
    summaries = rows.groupBy(*keys, "_seg").applyInPandas(
        _summarise(busy_micros, segment_micros),
        "user_id long, _chain long, _seg long, head array<long>, exits array<long>",
    )
    entries = summaries.groupBy(*keys).applyInPandas(
        _entries(busy_micros), "user_id long, _chain long, _seg long, _entry long"
    )
    bursts = (
        rows.join(entries, [*keys, "_seg"])
        .groupBy(*keys, "_seg")
        .applyInPandas(_mark(busy_micros), "query_id long, accepted boolean")
    )
    return requests.select("query_id", "user_id", "ts").join(single.unionByName(bursts), "query_id")
