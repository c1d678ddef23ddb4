"""Appeal of items and click features. All rows are made up for the test."""

import random

import pytest

from lodestar.operators.appeal import appeals
from lodestar.sources.catalog import Tables


def plain_appeals(cards: list[tuple], rounds: int = 5000) -> dict:
    """The same equations, solved by substituting one in the other."""
    items, ranks = {c[0] for c in cards}, {c[1] for c in cards}
    exposure = dict.fromkeys(ranks, 0.5)
    for _ in range(rounds):
        expected = {i: sum(exposure[r] for j, r, _ in cards if j == i) for i in items}
        appeal = {i: (sum(o for j, _, o in cards if j == i) + 1) / (expected[i] + 1) for i in items}
        exposure = {r: sum(o for _, s, o in cards if s == r) / sum(appeal[i] for i, s, _ in cards if s == r) for r in ranks}
    return {i: (expected[i], appeal[i]) for i in items}


def test_appeals_solve_the_equations(spark):
    draw = random.Random(3)
    # Item 0 is common and always on top; rank 4 is never opened.
    cards = [(0, 1, draw.random() < 0.5) for _ in range(40)]
    for _ in range(80):
        item, rank = draw.randrange(1, 7), draw.randrange(1, 5)
        cards.append((item, rank, rank < 4 and draw.random() < item / 7 / rank))
    rows = appeals(spark.createDataFrame(cards, "item_id long, rank int, opened boolean")).collect()
    expected = plain_appeals(cards, 600)
    assert {r.item_id: (r.expected, r.appeal) for r in rows} == {i: pytest.approx(e, rel=1e-3) for i, e in expected.items()}
    assert {r.item_id: (r.shown, r.opened) for r in rows} == {i: (sum(c[0] == i for c in cards), sum(c[2] for c in cards if c[0] == i)) for i in expected}
    assert sum(r.appeal for r in rows) / len(rows) == pytest.approx(1, rel=1e-4)


def test_without_opens_or_cards(spark):
    schema = "item_id long, rank int, opened boolean"
    assert [tuple(r) for r in appeals(spark.createDataFrame([(5, 1, False), (5, 2, False)], schema)).collect()] == [(5, 2, 0, 0.0, 1.0)]
    assert appeals(spark.createDataFrame([], schema)).count() == 0
