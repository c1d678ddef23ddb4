"""Fingerprints, their likeness, and the search within a radius."""

import random

from odd_documents import documents, empty, prose
from pyspark.sql import functions as F

from lodestar.llm import fingerprints


def test_equal_texts_agree_and_edited_ones_stay_close(spark):
    texts = [prose(i, 200) for i in range(60)]
    edited = [" ".join(t.split()[:150] + prose(1000 + i, 50).split()) for i, t in enumerate(texts)]
    rows = [(i, t) for i, t in enumerate(texts + edited + texts[:5])]
    found = {r["id"]: r["fingerprint"] for r in fingerprints.fingerprints(spark.createDataFrame(rows, "id long, text string"), ["id"]).collect()}
    agree = lambda a, b: 64 - ((found[a] ^ found[b]) & (2**64 - 1)).bit_count()
    assert all(found[i] == found[120 + i] for i in range(5))
    assert min(agree(i, 60 + i) for i in range(60)) > max(agree(i, i + 1) for i in range(59))


def test_votes_equal_a_direct_count(spark):
    texts = ["One two  three\ntwo", "word", "漢字かな", prose(4, 40)]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = {r["text"]: r["fingerprint"] for r in fingerprints.fingerprints(table, ["text"]).collect()}
    for text in texts:
        words = (" ".join(text) if text == "漢字かな" else text).lower().split()
        pairs = spark.createDataFrame([(w, n) for w, n in zip(words, [*words[1:], None])], "a string, b string")
        votes = [(r["h"], len(r["a"]) + len(r["b"] or "")) for r in pairs.select("a", "b", F.xxhash64("a", "b").alias("h")).collect()]
        total = sum(w for _, w in votes)
        expected = sum(1 << i for i in range(64) if 2 * sum(w for h, w in votes if h >> i & 1) > total)
        assert found[text] & (2**64 - 1) == expected


def test_odd_documents_keep_their_rows(spark):
    docs = documents(spark)
    found = fingerprints.fingerprints(docs, docs.columns)
    assert sorted(map(str, found.drop("fingerprint").collect())) == sorted(map(str, docs.collect()))
    without_words = found.where("text is null or trim(text) = ''").select("fingerprint").distinct().collect()
    assert [r[0] for r in without_words] == [0]
    assert fingerprints.fingerprints(empty(spark), ["doc_id"]).count() == 0


def test_every_pair_within_the_radius_is_found_once(spark):
    draw = random.Random(5)
    values = [draw.getrandbits(64) for _ in range(40)]
    for value in values[:20]:
        for bits in range(1, 7):
            values.append(value ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    table = spark.createDataFrame([(v,) for v in [*signed, signed[0], None]], "fingerprint long")
    for radius in (0, 3, 5):
        found = [(r["a"], r["b"], r["bits"]) for r in fingerprints.near_fingerprints(table, radius).collect()]
        distinct = sorted(set(signed))
        differ = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
        assert sorted(found) == [(a, b, differ(a, b)) for a in distinct for b in distinct if a < b and differ(a, b) <= radius]
    near = {r["fingerprint"]: r["near"] for r in fingerprints.near_counts(table, 3).collect()}
    assert near == {a: sum(differ(a, b) <= 3 for b in [*signed, signed[0]]) for a in signed}
