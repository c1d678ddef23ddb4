"""Hits that leave the scorer as answers: one row for each request, not shuffled again."""

import pytest

from lodestar.operators.intake import parse_requests
from lodestar.operators.scoring import answer_lists
from lodestar.plans import  incremental, recommend
from lodestar.session import scratch_path
from lodestar.sources.catalog import Tables
from tests.tables import at, vec, write_tables


@pytest.fixture(scope="module")
def root(spark):
    """Made-up requests and items."""
    asked = [(n, n % 3, n % 5, at(n), at(n), f'{{"text": "find {n}", "k": {n % 4}}}') for n in range(40)]
    items = [(n, f"title {n}", None, ["books", "music"][n % 2], None, None, None, at(0)) for n in range(30)]
    return write_tables(spark, {
        "requests": asked + [(90, 1, 1, at(90), at(90), "{"), (91, 1, 1, at(91), at(91), '{"text": "no vector"}')],
        "query_vectors": [(n, vec(1.0, n / 40), at(n)) for n in range(40)],
        "tracks": items,
        "track_vectors": [(n, vec(1.0, n / 30), at(0)) for n in range(30)],
    })


def above_scorer(rows) -> str:
    """The steps that follow the scoring of vectors."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return plan[: plan.index("CartesianProduct")]


def test_answers_are_the_same_in_any_blocks(spark):
    q = spark.createDataFrame([(n, [1.0, n / 50], n % 7, f"text {n}") for n in range(50)], "qid long, vec array<double>, k int, query string")
    i = spark.createDataFrame([(n, [1.0, n % 90 / 90], f"title {n}") for n in range(300)], "iid long, vec array<double>, title string")
    best = {n: sorted((-round(1.0 + n / 50 * (m % 90 / 90), 6), m) for m in range(300))[: n % 7] for n in range(50)}
    expected = {(n, n % 7, f"text {n}"): [(r, m, -s, f"title {m}") for r, (s, m) in enumerate(best[n], 1)] for n in range(50)}
    for options in ({}, {"items_per_block": 70, "queries_per_block": 9, "chunk": 16}):
        found = answer_lists(q, i, dim=2, **options).collect()
        assert len(found) == 50
        assert {(r.qid, r.k, r.query): [tuple(x) for x in r.found] for r in found} == expected
    assert [r.found for r in answer_lists(q, i.limit(0), dim=2).collect()] == [[]] * 50


def test_responses_do_not_shuffle_hits(spark, root):
    t = Tables(spark, root)
    found = recommend.responses(parse_requests(t.requests), t)
    assert "Exchange" not in above_scorer(found)
    rows = {r.query_id: r for r in found.collect()}
    assert len(rows) == 42 and rows[90].status == "invalid" and rows[91].status == "error" and rows[4].status == "empty"
    assert [(h.rank, h.item_id, h.track_name) for h in rows[2].recommendations] == [(1, 1, "title 1"), (2, 2, "title 2")]


def test_display_responses_do_not_shuffle_hits(spark, root):
    found = recommend.recommend_responses(spark, root)
    assert "Exchange" not in above_scorer(found)
    assert {r.query_id: r.category for r in found.collect()}[2] == "music"


def test_diversity_counts_groups_without_a_join_of_hits(spark, root):
    found = recommend.recommend_diversity(spark, root)
    assert "Join" not in above_scorer(found)
    assert {r.query_id: (r.hits, r.groups) for r in found.collect()}[2] == (2, 2)


def test_scheduled_runs_write_answers_without_a_shuffle(spark, root, monkeypatch):
    written = []
    monkeypatch.setattr(incremental, "write_batch", lambda rows, *_: written.append(rows))
    incremental.run_once(spark, root, scratch_path(spark, "job"), 0, at(100), commit=False)
    assert "Exchange" not in above_scorer(written[0]) and written[0].count() == 42


def test_best_items_of_each_group_come_in_one_row(spark):
    q = spark.createDataFrame([(n, [1.0, n / 20], n % 4) for n in range(20)], "qid long, vec array<double>, k int")
    i = spark.createDataFrame([(n, [1.0, n % 30 / 30], "abc"[n % 3]) for n in range(90)], "iid long, vec array<double>, grp string")
    for options in ({}, {"items_per_block": 20, "queries_per_block": 7}):
        for r in answer_lists(q, i, dim=2, each="grp", **options).collect():
            for grp in "abc":
                best = sorted((-round(1.0 + r.qid / 20 * (m % 30 / 30), 6), m) for m in range(90) if "abc"[m % 3] == grp)
                assert [x.iid for x in r.found if x.grp == grp][: r.k] == [m for _, m in best[: r.k]]
