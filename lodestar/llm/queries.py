"""The operators applied to a folder of tables, one function for each.

Texts, spans and ids are condensed to counts and digests, which compare easily
between runs. Tokeniser files are read from the folder that the environment
variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm import byte_bpe, language_id, lattice_lm, personal_data, quality_classifier, quality_rules, repeated_passages, simhash, source_mix, top_products
from lodestar.sources.tables import table_path


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(table_path(root, "documents"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def is_held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part that nothing is learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts, F.lit(0)) == part


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Each text encoded to tokens and decoded again."""
    vocabulary = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    encoded = byte_bpe.encode_documents(documents(spark, root).select("doc_id", "text"), vocabulary).drop("text")
    decoded = byte_bpe.decoder(spark, vocabulary)(F.col("token_ids"))
    return encoded.select(
        "doc_id", byte_bpe.token_count(F.col("token_ids")).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(decoded, 256).alias("decoded_sha256"),
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Sources weighing 3, 1 and 2 in turn, mixed to 150 % of all words."""
    mixed = source_mix.mix(documents(spark, root), source_mix.word_count(F.col("text")), weights=[3, 1, 2], share=1.5, most=2)
    return mixed.withColumn("taken", F.col("size") * F.col("times") + F.col("part")).drop("times", "part")


def text_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of words, symbols and repetition, and whether the rules keep the text."""
    judged = quality_rules.judge_documents(documents(spark, root), tokenizer_file("piece_bpe_32k.model"), ["doc_id"])
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, "n_tokens", "n_byte_tokens", "token_entropy")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprints of four-word shingles, linked within four bits."""
    found = simhash.near_duplicates(documents(spark, root), shingle=4, distance=4)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data by format, and with what its context gives away."""
    found = personal_data.find_personal_data(documents(spark, root).select("doc_id", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_format = F.filter("spans", lambda s: s["by_format"])
    kinds = F.transform(by_format, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_format).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def text_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A score of each text's quality, learned from four fifths of the labelled documents."""
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "quality").distinct()
    texts = documents(spark, root).select("doc_id", "text")
    model = quality_classifier.fit(texts.where(~is_held_out(5, 0)), "text", "quality", labels=labels, id="doc_id")
    scored = quality_classifier.score_documents(texts, model)
    return scored.select("doc_id", is_held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def text_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each text, learned from four fifths of the documents."""
    texts = documents(spark, root)
    model = language_id.fit(texts.where(~is_held_out(5, 0)), "text", "lang")
    found = texts.select("doc_id", is_held_out(5, 0).alias("held_out"), language_id.identifier(spark, model)("text").alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others."""
    vectors = spark.read.parquet(table_path(root, "embeddings"))
    return top_products.top_products(vectors, F.col("vec_id") % 50 == 0, 5)


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each text, learned from six sevenths of the documents."""
    return lattice_lm.score_documents(documents(spark, root), tokenizer_file("piece_bpe_32k.model"), is_held_out(7, 2))


def texts_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Each text without the passages of 200 bytes and more that occur elsewhere too."""
    cleaned = repeated_passages.remove_repeated_passages(documents(spark, root).select("doc_id", "text"), length=200)
    return cleaned.select("doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.remaining", 256).alias("kept_sha256"))
