"""Intake, blank text, categories, labels and cards on literal rows."""

from pyspark.sql import functions as F

from lodestar.functions import canonical_group, first_upper, is_blank
from lodestar.operators.intake import parse_requests
from lodestar.plans import index
from lodestar.sources.tables import SCHEMAS
from tables import at, write_tables


def _requests(bodies):
    return [(i + 1, 7, 1, at(i), at(i), b) for i, b in enumerate(bodies)]


def test_intake_types_and_reasons(spark):
    # made-up request bodies for the test, some deliberately broken
    bodies = [
        '{"text": "a", "k": 5}',
        '{"text": " a ", "k": "7"}',
        '{"k": 3, "text": "x"}',
        '{"text": "x"}',
        '{"text": "x", "k": null}',
        '{"text": "x", "k": 2.5}',
        '{"text": "x", "k": -1}',
        '{"text": 5, "k": 5}',
        '{"features": [1, 2]}',
        '{"text": "cut',
        '[1, 2]',
        '{"text": "ni\\u00f1o", "k": 10000, "client": "web"}',
        '{"text": "x", "k": true}',
    ]
    root = write_tables(spark, {"requests": _requests(bodies)})
    got = {r.query_id: (r.text, r.k, r.valid, r.reason) for r in index.request_intake(spark, root).collect()}
    assert got[1] == ("a", 5, True, None)
    assert got[2] == (" a ", 7, True, None)
    assert got[3] == ("x", 3, True, None)
    assert got[4] == ("x", 5, True, None)
    assert got[5] == ("x", None, False, "bad_k")
    assert got[6] == ("x", None, False, "bad_k")
    assert got[7] == ("x", -1, False, "bad_k")
    assert got[8][2:] == (False, "bad_text") and got[8][0] is None
    assert got[9][2:] == (False, "bad_text")
    assert got[10] == (None, None, False, "bad_json")
    assert got[11] == (None, None, False, "bad_json")
    assert got[12] == ("niño", 10000, True, None)
    assert got[13] == ("x", None, False, "bad_k")


def test_repeated_request_rows_count_once(spark):
    rows = _requests(['{"text": "a"}']) * 3
    root = write_tables(spark, {"requests": rows})
    assert index.request_intake(spark, root).count() == 1


def test_blank_covers_unicode_space_and_bom(spark):
    # made-up message texts for the test
    texts = ["\t", "\n", " ", "　", "﻿", "  \t ", "", None, " a ", "a"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.b for r in df.select(is_blank("t").alias("b")).collect()]
    assert got == [True] * 8 + [False, False]


def test_category_groups_and_labels(spark):
    raws = ["E-Commerce", "MUSIC", "Movie", "book", "Gaming", "restaurants", "game", "tv shows",
            "TV Shows", " music", "", None, "podcasts"]
    df = spark.createDataFrame([(r,) for r in raws], "c string")
    got = [r.g for r in df.select(canonical_group("c").alias("g")).collect()]
    assert got == ["shopping", "music", "movies", "books", "games", "food"] + ["discover"] * 7
    labels = spark.createDataFrame([("tv shows",), ("MUSIC",), (" music",)], "c string")
    assert [r.l for r in labels.select(first_upper("c").alias("l")).collect()] == ["Tv shows", "MUSIC", " music"]


def test_bodies_with_trailing_text_and_digits_with_a_newline_are_rejected(spark):
    # Bodies spoilt on purpose.
    bodies = ['{"text": "a"} junk', '{"text": "a"}, {"text": "b"}', '{"text": "a", "k": "5\\n"}', '{"text": "a", "k": "5"}', '{"text": "a"}, "end"']
    rows = [(i, 1, 1, at(i), at(i), body) for i, body in enumerate(bodies)]
    found = parse_requests(spark.createDataFrame(rows, SCHEMAS["requests"])).orderBy("query_id").collect()
    assert [(r["valid"], r["reason"]) for r in found] == [(False, "bad_json"), (False, "bad_json"), (False, "bad_k"), (True, None), (False, "bad_json")]
