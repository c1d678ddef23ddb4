"""Personal data, repeated passages, and learned scores."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from odd_documents import documents, empty, prose
from pyspark.sql import functions as F

from lodestar.llm import language_id, lattice_lm, personal_data, quality_classifier, repeated_passages, top_products

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_formats_and_contexts_give_personal_data(spark):
    # All names, numbers and addresses are made up for the test.
    known = [f"please call +1 (555) 010-{i:04d} today" for i in range(12)]
    odd = ["mail a.b@c.de_x@y.org now", "host 1.2.3.4.5 or 300.1.1.1", "card 4111 1111 1111 1111 or 4111 1111 1111 1112", "call 555-0199 then", "+1 2", "9" * 5000, "é🎉 x@y.zz", None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(known + odd)], "doc_id long, text string, kind int")
    found = {r["doc_id"]: [(s["kind"], r["text"][s["start"] : s["end"]], s["by_format"]) for s in r["spans"]] for r in personal_data.find_personal_data(docs).collect()}
    assert found[0] == [("phone", "+1 (555) 010-0000", True)]
    assert found[12] == [("email", "a.b@c.de", True), ("email", "_x@y.org", True)]
    assert found[13] == [("ip", "1.2.3.4", True)]
    assert found[14] == [("card", "4111 1111 1111 1111", True)]
    assert found[15] == [("phone", "555-0199", False)]
    assert [found[i] for i in (16, 17, 19, 20)] == [[], [], [], []] and found[18] == [("email", "x@y.zz", True)]
    redacted = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(docs).collect()}
    assert redacted[15] == "call [phone] then" and redacted[18] == "é🎉 [email]" and redacted[19] is None
    assert personal_data.redact_documents(empty(spark)).count() == 0


def discovered(spark, texts):
    """What is found by context in each text."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data.find_personal_data(docs).orderBy("doc_id").collect()
    return [[r["text"][s["start"] : s["end"]] for s in r["spans"] if not s["by_format"]] for r in rows]


def test_context_gives_whole_numbers_and_spelled_out_addresses(spark):
    # All numbers and addresses are made up for the test.
    seeds = [f"please call +1 (555) 010-{i:04d} or mail user{i}@example.com today" for i in range(120)]
    expected = {
        "call (555) 010-0199 now": ["(555) 010-0199"],
        "call 555 010 0199, then wait": ["555 010 0199"],
        "call 555-0199 555-0200": ["555-0199", "555-0200"],
        "call 1.2.3.4 555-0198": ["555-0198"],
        "Call (555-0197) 24 times": ["555-0197"],
        "mail jo(at)example.com.": ["jo(at)example.com"],
        "mail jo [at] example [dot] com please": ["jo [at] example [dot] com"],
        "call " + "- " * 5000 + "555-0196": ["555-0196"],
        "meet at 555 010 0199 or jo(at)example.com": [],
        "9 " * 3000 + "(" * 3000 + "a" * 30000 + "@" * 3000: [],
    }
    assert discovered(spark, seeds + list(expected))[120:] == list(expected.values())


def test_a_word_before_numbers_of_many_sorts_gives_nothing_away(spark):
    # Made-up telephone and order numbers.
    phones = [f"number +1 (555) 010-{i:04d} here" for i in range(45)]
    orders = [f"number {7_000_000 + i} here" for i in range(55)]
    assert not any(discovered(spark, phones + orders))


def test_found_numbers_reveal_further_patterns(spark):
    # Made-up telephone numbers; those after "tel" never have a country code.
    seeds = [f"call +1 (555) 010-{i:04d}" for i in range(400)]
    shared = [f"{word} 555-01{i}" for word in ("call", "tel") for i in range(10, 30)]
    further = [f"{word} 555-02{i}" for word in ("tel", "ring") for i in range(10, 12)]
    found = discovered(spark, seeds + shared + further)[400:]
    assert found == [[t.split()[1]] if t.split()[0] != "ring" else [] for t in shared + further]


@pytest.mark.parametrize("most_sorted", [repeated_passages.MOST_SORTED, 300])
def test_repeated_bytes_equal_a_direct_search(spark, most_sorted):
    length = 200
    shared = prose(70, 60)
    docs = documents(spark).select("doc_id", "text", "kept").unionByName(
        spark.createDataFrame([(200 + i, prose(300 + i, 20 + i) + shared[i:] + prose(400 + i, 9), "") for i in range(25)], "doc_id long, text string, kept string")
    )
    rows = repeated_passages.remove_repeated_passages(docs, length=length, most_sorted=most_sorted).collect()
    texts = [(r["text"] or "").encode() for r in rows]
    seen = Counter(t[i : i + length] for t in texts if len(t) < 100_000 for i in range(len(t) - length + 1))
    for row, text in zip(rows, texts):
        if len(text) >= 100_000:
            continue
        gone = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        left = bytes(b for b, g in zip(text, gone) if not g)
        assert (row["kept"]["n_bytes"], row["kept"]["n_removed"], row["kept"]["n_spans"], bytes(row["kept"]["remaining"])) == (len(text), int(gone.sum()), runs, left)
    assert repeated_passages.remove_repeated_passages(empty(spark)).count() == 0


def test_learned_scores_hold_on_unseen_texts(spark):
    # Texts spoilt on purpose, in two invented languages.
    rows = [(i, text + ("!! " * 5 if i % 4 == 0 else ""), 0 if i % 4 == 0 else 1, "ab" if i % 2 else "cd") for i in range(400) for text in [prose(i, 40) if i % 2 else prose(i, 40).translate(str.maketrans("aeioumnr", "uyäöüzkq"))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, lang string")
    seen, unseen = docs.where("doc_id % 5 > 0"), docs.where("doc_id % 5 = 0")
    scored = quality_classifier.score_documents(unseen, quality_classifier.fit(seen, "text", "quality")).collect()
    assert all((r["score"] >= 0.3) == (r["quality"] == 1) for r in scored)
    identify = language_id.identifier(spark, language_id.fit(seen, "text", "lang"))
    assert all(r["p"]["lang_pred"] == r["lang"] for r in unseen.select("lang", identify("text").alias("p")).collect())
    odd = documents(spark).select("text", identify("text").alias("p")).collect()
    assert all((r["p"]["lang_pred"] == "und") == (not any(map(str.isalpha, r["text"] or ""))) for r in odd)
    nothing = quality_classifier.fit(empty(spark), "text", "n_chars")
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score_documents(documents(spark), nothing).collect())
    assert language_id.fit(empty(spark), "text", "lang").languages == []


def test_codewords_differ():
    for count in (2, 4, 7, 30):
        code = language_id.codewords(count)
        assert len({tuple(row) for row in code}) == count


def all_segmentations(word, probability):
    if not word:
        return 1.0
    return sum(probability(word[:n]) * all_segmentations(word[n:], probability) for n in range(1, len(word) + 1))


def test_lattice_sums_all_segmentations():
    with open(MODEL, "rb") as file:
        pieces = lattice_lm.Pieces(file.read())
    log_p = np.log(np.random.default_rng(3).dirichlet(np.ones(pieces.count)))
    size = pieces.count

    def probability(part):
        piece = pieces.tokenizer.piece_to_id(part)
        if piece != pieces.tokenizer.unk_id() and pieces.tokenizer.id_to_piece(piece) == part and piece < size:
            return math.exp(log_p[piece])
        return math.exp(log_p[pieces.byte_ids[list(part.encode())]].sum()) if len(part) == 1 else 0.0

    words = ["the", "meadows", "ünï漢🎉", "a"]
    found = lattice_lm.word_log_probabilities(words, pieces, log_p)
    for word, log in zip(words, found):
        assert abs(log - math.log(all_segmentations(lattice_lm.WORD_START + word, probability))) < 1e-9


def test_word_model_equals_a_direct_count(spark):
    docs = documents(spark)
    out = F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False))
    rows = lattice_lm.score_documents(docs, MODEL, out).collect()
    texts = [(r["doc_id"], r["out"], (r["text"] or "").encode().lower().split() + [None]) for r in docs.select("doc_id", out.alias("out"), "text").collect()]
    counts = Counter(w for _, held, words in texts if not held for w in words)
    total = sum(counts.values())
    expected = sorted((str(i), held, len(w), sum(counts[x] > 0 for x in w), total, round(sum(math.log10((counts[x] + 1) / (total + 1 * (len(counts) + 1))) for x in w), 4)) for i, held, w in texts)
    assert sorted((str(r[0]), *r[1:5], round(r["base_score"], 4)) for r in rows) == expected
    assert all(r["score"] < 0 for r in rows)
    assert lattice_lm.score_documents(empty(spark), MODEL, F.lit(False)).count() == 0


def test_best_products_equal_a_full_search(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(3000, 12)) * draw.choice([0.1, 1, 3], (3000, 1))
    vectors[100:140] = vectors[100]
    odd = [(5000, None), (5001, [None] * 12), (5002, [math.nan] * 12), (None, [1.0] * 12), (5003, [1.0, 2.0]), (100, vectors[100].tolist())]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_products.top_products(table, F.col("vec_id") % 50 == 0, 5).orderBy("query_id", "rank").collect()
    whole = np.floor(vectors * 256).astype(np.int64)
    expected = []
    for q in range(0, 3000, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != q][:5]
        expected += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)]
    assert list(map(tuple, found)) == expected
    assert top_products.top_products(table.limit(0), F.lit(True), 5).count() == 0
