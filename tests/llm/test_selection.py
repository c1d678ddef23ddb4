"""Mixing, quality rules, and near-duplicates."""

import os
import random
import re
from collections import Counter

import pytest
import xxhash
from odd_documents import documents, empty, prose
from pyspark.sql import functions as F

from lodestar.llm import personal_data, quality_rules, repeated_passages, simhash, source_mix

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def mixed(docs, **more):
    return source_mix.mix(docs, source_mix.word_count(F.col("text")), weights=[3, 1, 2], share=1.5, most=2, **more)


def test_sources_reach_their_targets_and_reruns_agree(spark):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 7), None if i % 9 == 0 else f"s{i % 9 // 3}") for i in range(900)], "doc_id long, text string, source string")
    rows = mixed(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed(docs.repartition(7)).collect()))
    sources = {}
    for r in rows:
        assert 0 <= r["times"] <= 2
        assert 0 <= r["part"] < max(1, r["size"]) and r["size"] * r["times"] + r["part"] <= 2 * r["size"]
        sources.setdefault((r["source_size"], r["target"]), []).append(r["size"] * r["times"] + r["part"])
    total = sum(size for size, _ in sources)
    assert abs(sum(target for _, target in sources) - 1.5 * total) < 1e-6 * total
    for (size, target), taken in sources.items():
        assert target <= 2 * size + 1e-6 and abs(sum(taken) - target) <= 0.5


@pytest.mark.parametrize("count", [6, 12])
def test_equal_sources_reach_the_whole_size(spark, count):
    sizes = spark.createDataFrame([(f"s{i:02d}", 100, 1) for i in range(count)], "source string, source_size long, ranges long")
    targets = [r["target"] for r in source_mix.source_targets(sizes, [3, 1, 2], 1.5, 2).collect()]
    assert abs(sum(targets) - 150 * count) < 1e-6 and max(targets) <= 200


def test_taken_documents_keep_their_columns(spark):
    docs = documents(spark)
    taken = source_mix.take(docs, weights=[1], share=2.0)
    assert taken.columns == docs.columns and taken.count() == 2 * docs.count()
    assert mixed(empty(spark)).count() == 0


def test_a_budget_ends_within_a_document(spark):
    docs = spark.createDataFrame([(i, f" {prose(i, 40)}\n", "one" if i % 3 else "two") for i in range(30)], "doc_id long, text string, source string")
    taken = source_mix.take(docs, weights=[1, 5], share=0.37).collect()
    whole = {r["doc_id"]: r["text"] for r in docs.collect()}
    cut = [r["text"] for r in taken if r["text"] != whole[r["doc_id"]]]
    assert len(cut) == 2 and all(any(t.startswith(c) for t in whole.values()) for c in cut)
    assert sum(len(r["text"].split()) for r in taken) == round(0.37 * 1200)


INSIDE = ["text_hash", "added", "kept_hash", "repeated_hash", "wanted_times", "times", "part", "words", "known_hash", "spans_hash", "repeated_spans", "id", "print", "root", "own_0", "covered", "other", "wanted_id", "all_spans"]


@pytest.mark.parametrize("operator", [simhash.drop_near_duplicates, source_mix.take, personal_data.redact_documents, repeated_passages.remove_repeated_passages, lambda d: quality_rules.drop_low_quality(d, MODEL)])
def test_columns_named_like_those_inside_stay_as_they_are(spark, operator):
    texts = {i: prose(i, 60) for i in range(8)}
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in texts.items()], "doc_id long, text string, lang string, source string")
    named = docs.select("*", *[F.concat(F.lit(f"{c} "), F.col("doc_id").cast("string")).alias(c) for c in INSIDE])
    rows = operator(named).collect()
    assert len(rows) == 8
    for r in rows:
        assert r["text"] == texts[r["doc_id"]] and all(r[c] == f"{c} {r['doc_id']}" for c in INSIDE)


def measures(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_a_direct_count(spark):
    rows = quality_rules.judge_documents(documents(spark), MODEL, ["text"]).collect()
    assert len(rows) == documents(spark).count()
    for r in rows:
        counted = measures(r["text"])
        assert counted == tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"))
        assert r["base_failed"] == (counted[0] < 50 or 2 * counted[4] > counted[0])
        assert not (r["base_failed"] and r["kept"])


def test_symbol_laden_texts_are_dropped_and_prose_stays(spark):
    good = [(i, prose(i, 120), "en") for i in range(60)]
    # Text spoilt on purpose: symbols after every word.
    bad = [(100 + i, re.sub(r"(\w) ", r"\1%%% ", prose(200 + i, 120)), "en") for i in range(3)]
    docs = spark.createDataFrame(good + bad, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality_rules.drop_low_quality(docs, MODEL).collect()}
    assert kept == set(range(60))
    assert quality_rules.drop_low_quality(empty(spark), MODEL).count() == 0


def test_long_texts_on_differing_topics_stay(spark):
    # Made-up texts: a topic sets how many of the words are long ones.
    short = "the of and to in is was for on with as by at from his her they are this had not but all one who will more when out up".split()
    long = "information government international development organization university community management environment performance education particularly technology association different".split()

    def text(seed, words, share):
        draw = random.Random(seed)
        return " ".join(draw.choice(long if draw.random() < share else short) for _ in range(words))

    many = [(i, text(i, 60 + i % 40, 0.5), "en") for i in range(300)]
    topics = [(1000 + i, text(1000 + i, 1500, 0.4 + 0.01 * i), "en") for i in range(21)]
    spoilt = [(2000, re.sub(r"(\w) ", r"\1%%% ", text(2000, 1500, 0.5)), "en")]
    docs = spark.createDataFrame(many + topics + spoilt, "doc_id long, text string, lang string")
    kept = {r["doc_id"] for r in quality_rules.drop_low_quality(docs, MODEL).collect()}
    assert kept >= {i for i, _, _ in topics} and 2000 not in kept


def direct_fingerprint(text):
    words = [w.encode().lower() for w in WORD.findall(text or "")]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_equal_those_of_all_pairs(spark):
    near = [(100 + i, " ".join([*prose(50, 400).split(), *prose(i, i % 3).split()])) for i in range(40)]
    docs = spark.createDataFrame(near, "doc_id long, text string").unionByName(documents(spark).select("doc_id", "text"))
    rows = docs.collect()
    prints = [direct_fingerprint(r["text"]) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {}
    for r, g in zip(rows, group):
        ids = [x for x in (smallest.get(g), r["doc_id"]) if x is not None]
        smallest[g] = min(ids) if ids else None
    expected = Counter((r["doc_id"], p - (p >> 63 << 64), smallest[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_duplicates(docs).collect())) == expected
    kept = simhash.drop_near_duplicates(docs)
    assert kept.count() == len(set(group)) and simhash.near_duplicates(empty(spark)).count() == 0


def test_every_close_pair_shares_a_table():
    masks = simhash.table_masks(4)
    for bits in ([0, 1, 2, 3], [5, 36, 62, 63], [7, 7, 38, 11], [60, 61, 62, 63]):
        changed = sum(1 << b for b in set(bits))
        assert any(mask & changed == 0 for mask in masks)
