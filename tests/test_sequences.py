"""Per-user sequence rules: admission, segments, sessions, hot keys."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from lodestar.plans import requests as RQ
from lodestar.plans import telemetry as TM
from tables import at, write_tables


def test_admission_accepts_first_and_third_of_a_burst(spark):
    # made-up requests for the test
    bodies = '{"text": "a"}'
    rows = [(1, 7, 1, at(0.0), at(0.0), bodies), (2, 7, 1, at(0.3), at(0.3), bodies),
            (3, 7, 1, at(0.6), at(0.6), bodies), (4, 8, 2, at(0.1), at(0.1), bodies),
            (5, 7, 1, at(0.9), at(0.9), bodies), (6, 7, 1, at(1.3), at(1.3), bodies)]
    root = write_tables(spark, {"requests": rows})
    got = {r.query_id: r.accepted for r in RQ.request_admission(spark, root).collect()}
    assert got == {1: True, 2: False, 3: True, 4: True, 5: False, 6: True}


def _events(rows):
    return [(i + 1, u, at(t), at(t), a, None, None, None, None, "web") for i, (u, t, a) in enumerate(rows)]


def test_sessions_keep_a_gap_of_exactly_thirty_minutes(spark):
    rows = _events([(7, 0, "send"), (7, 1800, "page_view"), (7, 3600.000001, "send"), (8, 10, "SEND")])
    root = write_tables(spark, {"ui_events": rows})
    got = sorted((r.user_id, r.events, r.sends) for r in TM.session_conversations(spark, root).collect())
    assert got == [(7, 1, 1), (7, 2, 1), (8, 1, 1)]


def test_segments_count_resets_including_miscased(spark):
    rows = _events([(7, 0, "send"), (7, 1, "NEW_CHAT"), (7, 2, "send"), (7, 3, "new-chat"), (7, 4, "send")])
    root = write_tables(spark, {"ui_events": rows})
    got = [r.segment for r in TM.conversation_segments(spark, root).orderBy("ts").collect()]
    assert got == [0, 1, 1, 2, 2]


def test_admission_segments_equal_the_sequential_rule_for_a_continuous_sender(spark):
    from lodestar.operators.admission import admit

    rng = np.random.default_rng(11)
    rows = []
    qid = 0
    # user 7 never pauses 600 ms: one chain of 3,000 sends over many segments
    for user, n, gap in [(7, 3000, 590_000), (8, 200, 900_000), (9, 50, 900_000)]:
        t = 0
        for _ in range(n):
            t += int(rng.integers(0, gap))
            qid += 1
            rows.append((qid, user, t))
    pdf = pd.DataFrame(rows, columns=["query_id", "user_id", "t"])
    df = spark.createDataFrame(pdf).select("query_id", "user_id", F.timestamp_micros("t").alias("ts"))
    got = {r.query_id: r.accepted for r in admit(df, segment_micros=2_000_000).collect()}
    expected = {}
    for _, g in pdf.sort_values(["user_id", "t", "query_id"]).groupby("user_id"):
        last = None
        for q, t in zip(g.query_id, g.t):
            ok = last is None or t - last >= 600_000
            if ok:
                last = t
            expected[q] = ok
    assert got == expected
