"""Rules on how a public tokeniser sees a text.

A subword vocabulary learned from ordinary prose writes ordinary prose in few,
varied tokens. Shouted, garbled or symbol-laden text needs more tokens for its
characters, unknown characters fall back to bytes, and repetition lowers the
entropy of the tokens. What is usual depends on the language, so each language
has bands of its own, drawn from the quartiles of all its documents.

The same pass counts words, symbols, repeated lines and repeated phrases.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.session import cut_lineage, ship_package

SYMBOLS = "#*$%&|<>"
#: Words that a Python worker remembers before it starts afresh; the number must stay below 2 ** 20.
REMEMBERED = 500_000
#: Bytes of text that are measured at a time.
CHUNK = 2_000_000
#: Parts into which the texts of one language are dealt while they meet its median.
PARTS = 64
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_tokens long, n_byte_tokens long, token_entropy double"
)


class WordTable:
    """Numbers for words, and what the tokeniser makes of each word."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.tokenizer.get_piece_size()
        self.is_byte = np.array([self.tokenizer.is_byte(i) or self.tokenizer.is_unknown(i) for i in range(size)])
        self.reset()

    def reset(self) -> None:
        self.number: dict[bytes, int] = {}
        self.chars, self.symbols, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.tokens = np.zeros(0, np.int32)

    def numbers(self, words: list[bytes]) -> np.ndarray:
        new = list(set(words).difference(self.number))
        if new:
            texts = [w.decode() for w in new]
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            tokens = self.tokenizer.encode(texts, num_threads=1)
            self.chars = np.append(self.chars, np.fromiter(map(len, texts), np.int64, len(new)))
            self.symbols = np.append(self.symbols, [0 if t.isalnum() else sum(map(t.count, SYMBOLS)) for t in texts])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum([len(t) for t in tokens]))
            self.tokens = np.append(self.tokens, np.fromiter((i for t in tokens for i in t), np.int32))
        return np.fromiter(map(self.number.__getitem__, words), np.int64, len(words))

    def tokens_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of the words in turn, and how many each word has."""
        counts = self.starts[numbers + 1] - self.starts[numbers]
        skip = np.repeat(self.starts[numbers] - np.append(0, np.cumsum(counts)[:-1]), counts)
        return self.tokens[skip + np.arange(len(skip))], counts

    def measure(self, texts: list[bytes]) -> list[tuple]:
        """One tuple of MEASURES for each text."""
        if len(self.number) > REMEMBERED:
            self.reset()
        split = [text.split() for text in texts]
        numbers = self.numbers([w for words in split for w in words])
        tokens, counts = self.tokens_of(numbers)
        ends = np.cumsum([len(words) for words in split]).tolist()
        token_ends = np.append(0, np.cumsum(counts))
        out = []
        for text, start, end in zip(texts, [0, *ends], ends):
            if start == end:
                out.append((0, 0, 0, 0, 0, 0, 0, 0.0))
                continue
            own, used = numbers[start:end], tokens[token_ends[start] : token_ends[end]]
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            out.append((
                end - start, int(self.chars[own].sum()), int(self.symbols[own].sum()), len(lines) - len(set(lines)),
                repeated_words(own), len(used), int(self.is_byte[used].sum()), entropy(used),
            ))
        return out


def repeated_words(numbers: np.ndarray) -> int:
    """Words in three-word windows that occur twice or more."""
    if len(numbers) < 4:
        return 0
    windows = numbers[:-2] << 40 | numbers[1:-1] << 20 | numbers[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    often = np.zeros(len(numbers), bool)
    for k in range(3):
        often[order[1:][same] + k] = True
        often[order[:-1][same] + k] = True
    return int(often.sum())


def entropy(tokens: np.ndarray) -> float:
    """Bits of entropy of the tokens, as a share of the most that so many can have."""
    if len(tokens) < 2:
        return 0.0
    ordered = np.sort(tokens)
    runs = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
    return float(1 - (runs * np.log2(runs)).sum() / (len(tokens) * np.log2(len(tokens))))


@lru_cache(maxsize=1)
def word_table(model: bytes) -> WordTable:
    """Loaded once in each Python worker."""
    return WordTable(model)


def measurer(spark: SparkSession, model: str):
    """A function from a text column to a struct of MEASURES; zeros for null and empty texts.

    ``model`` is the path of a sentencepiece model with byte fallback on the
    submitting machine; the file is sent to the executors.
    """
    ship_package(spark)
    with open(model, "rb") as file:
        sent = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf(MEASURES)
    def measure(texts: pd.Series) -> pd.DataFrame:
        table, out, part, size = word_table(sent.value), [], [], 0
        for text in texts:
            part.append((text or "").encode())
            size += len(part[-1])
            if size > CHUNK:
                out += table.measure(part)
                part, size = [], 0
        return pd.DataFrame(out + table.measure(part), columns=[m.split()[0] for m in MEASURES.split(", ")])

    return measure


def too_repetitive_or_short(least_words: int = 50, most_repeated: float = 0.5) -> Column:
    """True for measures of a text with few words or with mostly repeated phrases."""
    return (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))


def judge(measured: DataFrame, language: str, fence: float = 1.5, far_fence: float = 3.0, least_spread: float = 0.02, most_bytes: float = 0.1) -> DataFrame:
    """``measured`` with ``base_failed`` and ``kept``.

    ``measured`` has the columns of MEASURES and ``language``; it is read
    twice. Bands come from the texts that pass the base rules, each set of
    measures counted once, so copies do not narrow them:

    * entropy of the tokens, by language and length: ``fence`` times the middle
      half's spread below its quartile;
    * characters per token, by language: ``far_fence`` times the spread beyond
      either quartile. Chance choice of words scatters short texts more, while
      topic and style move texts of any length. So one fence is drawn for the
      deviation times the root of the length, one for the deviation itself, and
      the two add like independent errors;
    * at most ``most_bytes`` of the tokens stand for single bytes.

    The spread counts as ``least_spread`` of the median at least. Null is a
    language like any other; a language with a single text has no outliers.
    """
    length = F.floor(2 * F.log2("n_words"))
    fertility = F.try_divide("word_chars", "n_tokens")
    marked = measured.withColumns({"base_failed": too_repetitive_or_short(), "fertility": fertility, "length": length, "group": F.coalesce(F.col(language), F.lit(""))})
    usual = marked.where("not base_failed").select("group", "length", "n_words", "fertility", "token_entropy").distinct()

    def quartiles(value: Column) -> Column:
        return F.percentile_approx(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000)

    entropies = usual.groupBy(F.col("group").alias("e_group"), F.col("length").alias("e_length")).agg(quartiles(F.col("token_entropy")).alias("e"))
    middle = usual.groupBy(F.col("group").alias("m_group")).agg(quartiles(F.col("fertility"))[1].alias("middle"))
    part = F.pmod(F.hash("n_words", "fertility"), F.lit(PARTS))
    middles = middle.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    strayed = F.col("fertility") / F.col("middle") - 1
    by_chance = strayed * F.sqrt("n_words")
    fertilities = (
        usual.join(middles, (F.col("group") == F.col("m_group")) & (part == F.col("part"))).withColumns({"strayed": strayed, "by_chance": by_chance})
        .groupBy(F.col("group").alias("f_group"))
        .agg(quartiles(F.col("by_chance")).alias("f"), quartiles(F.col("strayed")).alias("t"), F.first("middle").alias("middle"))
    )
    spread = F.greatest(F.col("e")[2] - F.col("e")[0], least_spread * F.col("e")[1])
    usual_entropy = F.col("token_entropy") >= F.col("e")[0] - fence * spread
    f_spread = F.greatest(F.col("f")[2] - F.col("f")[0], F.lit(least_spread))
    t_spread = F.col("t")[2] - F.col("t")[0]
    below = F.hypot((F.col("f")[0] - far_fence * f_spread) / F.sqrt("n_words"), F.col("t")[0] - far_fence * t_spread)
    above = F.hypot((F.col("f")[2] + far_fence * f_spread) / F.sqrt("n_words"), F.col("t")[2] + far_fence * t_spread)
    usual_fertility = strayed.between(-below, above)
    few_bytes = F.col("n_byte_tokens") <= most_bytes * F.col("n_tokens")
    # Texts of one language meet their bands in many tasks, copies of one text too.
    every_part = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    bands = entropies.join(fertilities, F.col("e_group") == F.col("f_group")).withColumn("e_part", every_part)
    dealt = marked.withColumn("dealt", F.pmod(F.monotonically_increasing_id(), F.lit(PARTS)).cast("int"))
    return (
        dealt.join(bands, (F.col("group") == F.col("e_group")) & (F.col("length") == F.col("e_length")) & (F.col("dealt") == F.col("e_part")), "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(usual_entropy & usual_fertility & few_bytes, F.lit(True)))
        .select(*measured.columns, "base_failed", "kept")
    )


def judge_documents(documents: DataFrame, model: str, keep: list[str], text: str = "text", language: str = "lang") -> DataFrame:
    """The columns ``keep``, MEASURES, ``base_failed`` and ``kept``, one row for each document.

    The measures are written to the checkpoint folder once, without the texts.
    """
    measured = documents.select(*keep, F.col(language).alias("judged_language"), measurer(documents.sparkSession, model)(F.col(text)).alias("measured"))
    return judge(cut_lineage(measured.select(*keep, "judged_language", "measured.*")), "judged_language").drop("judged_language")


def drop_low_quality(documents: DataFrame, model: str, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents that the rules keep, with all their columns.

    The verdict depends on the text and its language alone, so rejected texts
    are named by their hash: ids may be null or repeat.
    """
    named = documents.select(F.xxhash64(text, language).alias("text_hash"), text, language)
    rejected = judge_documents(named, model, ["text_hash"], text, language).where("not kept").select("text_hash").distinct()
    return documents.join(rejected, F.xxhash64(documents[text], documents[language]) == rejected["text_hash"], "left_anti")
