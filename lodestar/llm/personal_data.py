"""Personal data in texts: fixed formats, and identifiers found by their context.

E-mail addresses, IP addresses, payment cards and international phone numbers
have formats of their own. They are also seeds: the word before a seed is a
lexical pattern of its kind. A graph joins each pattern with the identifiers
that follow it anywhere in the corpus, known or not. A pattern scores the share
of known ones. What a high-confidence pattern introduces is personal data too,
such as a phone number without its country code after "call", and a seed for
further patterns.

Only Spark's own functions run. Results depend on a text alone, so texts are
named by their hash and ids may repeat or be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.columns import set_aside
from lodestar.session import cut_lineage

KINDS = ("email", "ip", "card", "phone")
#: What ends in a longer run cannot start within it, so a match starts at a
#: run's first character or where the last match ended; possessive groups
#: match long runs without recursion. Neither changes what is found.
FORMATS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A character that every match has; texts without it are not searched.
MARK = {"email": "@", "ip": ".", "card": "", "phone": "+"}
#: Stands for each character of a span that a format has found.
COVER = "\uffff"
#: Only punctuation is left of the word.
WORD_END = r"(?![^\x20\x09-\x0D\p{L}\p{N}]*+[\p{L}\p{N}])"
#: Digits with at most two marks between them, by how many follow the first.
GROUP = r"\(?+[0-9](?:[()./-]{0,2}+[0-9]){%s}+\)?+" + WORD_END
NAME = r"[^\x20\x09-\x0D@()\[\]{}<>,;:\x22\uffff]++"
AT, DOT = (rf"\x20?+[(\[{{<]\x20?+(?i:{word})\x20?+[)\]}}>]\x20?+" for word in ("at", "dot"))
#: What may be an identifier: an address, with its signs spelled out or not; digit
#: groups side by side, up to one of seven digits or more, which is a number of its
#: own; any other word with four digits or more.
IDENTIFIER = (
    rf"{COVER}++|(?<![^\x20\x09-\x0D])(?:"
    rf"[(\[{{<\x22]*+{NAME}(?:@|{AT}){NAME}(?:{DOT}{NAME})*+"
    rf"|[^\x20\x09-\x0D\p{{L}}\p{{N}}(\uffff]*+(?:{GROUP % '0,5'}(?:[\x20\x09]++{GROUP % '1,5'})*+(?:[\x20\x09]++{GROUP % '6,'})?+|{GROUP % '6,'})"
    r"|(?=(?:[^\x20\x09-\x0D0-9\uffff]*+[0-9]){4})[^\x20\x09-\x0D\uffff]++)"
)
#: Tells addresses from numbers.
ADDRESS = rf"@|{AT}"
#: Of a longer word, as in scripts without spaces, so many of its last characters are the context.
LONGEST = 64
#: The last word with a letter or digit, in a text that is read backwards.
LAST_WORD = r"\A(?:[^\p{L}\p{N}]*[\x20\x09-\x0D])?([^\x20\x09-\x0D]*[\p{L}\p{N}][^\x20\x09-\x0D]*+)"
SPAN = "array<struct<start:int,end:int,value:string,context:string>>"


def matches(text: Column, pattern: str) -> Column:
    """Start and end (exclusive, in code points), value and preceding word of each match.

    Matches with nothing but punctuation between them share the word before the first.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["value"])
        word = F.lower(F.reverse(F.left(F.regexp_extract(F.reverse(pair["gap"]), LAST_WORD, 1), F.lit(LONGEST))))
        context = F.when(word != "", word).otherwise(done["context"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"), context.alias("context"))
        return F.struct(end.alias("at"), context.alias("context"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("context"), F.array().cast(SPAN).alias("spans"))
    # The text after the last match has no value and is left out.
    return F.aggregate(F.filter(found, lambda p: p["value"].isNotNull()), none, add, lambda done: done["spans"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has the right check digit."""
    values = F.transform(F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def is_valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(r"^(?:(?:^|\.)0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})){4}$")
    if kind == "card":
        return F.when(F.length(digits(value)).between(16, 19), passes_luhn(digits(value))).otherwise(False)
    if kind == "phone":
        return F.length(digits(value)).between(8, 15)
    return F.lit(True)


def formatted(text: Column, kind: str) -> Column:
    """Spans of one kind by its format; none for null."""
    worth = text.contains(MARK[kind]) & text.rlike("@" if kind == "email" else "[0-9]")
    spans = F.filter(matches(text, FORMATS[kind]), lambda s: is_valid(kind, s["value"]))
    return F.when(worth, spans).otherwise(F.array().cast(SPAN))


def covered(text: Column, spans: Column) -> Column:
    """The text with COVER for each character of the spans."""
    def add(done: Column, s: Column) -> Column:
        start = F.greatest(done["at"], s["start"])
        end = F.greatest(start, s["end"])
        gap = F.substring(text, done["at"] + 1, start - done["at"])
        return F.struct(end.alias("at"), F.concat(done["text"], gap, F.repeat(F.lit(COVER), end - start)).alias("text"))

    none = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    whole = F.aggregate(F.array_sort(spans), none, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.lit(2**31 - 1))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def identifiers(text: Column) -> Column:
    """What may be an identifier in a covered text, without the punctuation around it."""
    # The bracket of an area code belongs to the number.
    lead = r"^(?:(?!\([0-9]++\)[^A-Za-z0-9]*+[0-9])[^0-9\p{IsLatin}])*+"

    def trimmed(s: Column) -> Column:
        skipped = F.char_length(F.regexp_extract(s["value"], lead, 0))
        value = F.regexp_replace(s["value"], lead + r"|[^0-9\p{IsLatin}]++\z", "")
        start = s["start"] + skipped
        return F.struct(start.alias("start"), (start + F.char_length(value)).alias("end"), value.alias("value"), s["context"].alias("context"))

    found = F.filter(F.transform(matches(text, IDENTIFIER), trimmed), lambda s: (F.length(digits(s["value"])) >= 4) | s["value"].rlike(ADDRESS))
    return F.when(text.rlike(f"[0-9]|{ADDRESS}"), found).otherwise(F.array().cast(SPAN))


def trusted_patterns(edges: DataFrame, confidence: float, support: int) -> DataFrame:
    """``context``, ``kind`` and ``score`` of the patterns whose identifiers are known well enough.

    A known identifier weighs as much as its score, an unknown one fully. The
    pattern's own score is the mean over all, so it falls from one generation
    to the next.
    """
    def of(kind: str) -> Column:
        return F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)

    sums = [c for k in KINDS for c in (F.sum(F.col("weight") * of(k)).alias(k), F.sum(of(k)).alias(f"{k}_support"))]
    judged = F.sum(F.col("weight") * F.coalesce("score", F.lit(1.0)))
    patterns = edges.groupBy("context").agg(F.sum("weight").alias("all"), judged.alias("judged"), *sums)
    found = [
        F.when((F.col(k) >= confidence * F.col("judged")) & (F.col(f"{k}_support") >= support), F.struct(F.lit(k).alias("kind"), (F.col(k) / F.col("all")).alias("score")))
        for k in KINDS
    ]
    return patterns.select("context", F.coalesce(*found).alias("found")).where("found is not null").select("context", "found.*")


def introduced(edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """``context``, ``value``, ``kind`` and ``score`` of the identifiers without a format that ``patterns`` introduce."""
    # What introduces cards or telephone numbers says nothing about an address.
    fits = (F.col("kind") == "email") | ~F.col("value").rlike(ADDRESS)
    return edges.where("not by_format").select("context", "value").join(patterns, "context").where(fits)


def discover(occurrences: DataFrame, confidence: float = 0.9, support: int = 5) -> DataFrame:
    """``context``, ``value`` and ``kind`` of identifiers that trusted patterns introduce.

    ``occurrences`` has ``context``, ``value`` and ``kind``, null if unknown. A
    pattern is trusted with a kind if at least ``confidence`` of what follows it
    are seeds of that kind, ``support`` different ones or more. Unknown
    identifiers count against it. What it introduces becomes a seed for other
    patterns, weighing as much as the pattern's score, until no pattern is
    added. A trusted pattern keeps its first score, so none raises its own.
    Ties between kinds go to the first.
    """
    kind = F.coalesce(*(F.max(F.when(F.col("kind") == k, F.lit(k))) for k in KINDS))
    edges = cut_lineage(
        occurrences.where("context <> ''").groupBy("context", "value").agg(F.count("*").alias("weight"), kind.alias("kind"))
        .withColumns({"by_format": F.col("kind").isNotNull(), "score": F.when(F.col("kind").isNotNull(), 1.0)})
    )
    trusted = fresh = cut_lineage(trusted_patterns(edges, confidence, support))
    while not fresh.isEmpty():
        best = F.max(F.struct("score", "kind")).alias("best")
        revealed = introduced(edges.where("kind is null"), fresh).groupBy("value").agg(best)
        edges = cut_lineage(
            edges.join(revealed, "value", "left")
            .withColumns({"kind": F.coalesce("kind", "best.kind"), "score": F.coalesce("score", "best.score")}).drop("best")
        )
        fresh = cut_lineage(trusted_patterns(edges, confidence, support).join(trusted, "context", "left_anti"))
        trusted = trusted.unionByName(fresh)
    return introduced(edges, trusted).drop("score")


def find_personal_data(documents: DataFrame, text: str = "text", to: str = "spans", **trust) -> DataFrame:
    """``documents`` with an array ``to`` of struct(kind, start, end, by_format).

    Spans are in the order of KINDS, then by start; ends are exclusive and both
    count code points. Those with ``by_format`` fit a format; the others were
    found by their context (see ``discover`` for ``trust``) and overlap none of
    these. Null and empty texts have no spans. A column that is already called
    ``to`` is replaced.
    """
    columns = [c for c in documents.columns if c != to]
    documents, own = set_aside(documents)
    column = F.col(own[text])
    by_format = {f"known_{k}": formatted(column, k) for k in KINDS}
    texts = (
        documents.where(column.rlike(f"[0-9]|{ADDRESS}")).withColumns(by_format)
        .withColumn("covered", covered(column, F.concat(*by_format))).withColumn("other", identifiers(F.col("covered")))
        .select(F.xxhash64(column).alias("text_hash"), *by_format, "other").dropDuplicates(["text_hash"])
    )
    texts = cut_lineage(texts)

    def tagged(spans: str, kind: str | None) -> Column:
        return F.transform(spans, lambda s: F.struct(s["context"].alias("context"), s["value"].alias("value"), F.lit(kind).cast("string").alias("kind")))

    seeds = [tagged(f"known_{k}", k) for k in KINDS]
    found = discover(texts.select(F.inline(F.concat(*seeds, tagged("other", None)))), **trust)
    places = texts.select("text_hash", F.inline("other")).join(found, ["context", "value"])
    added = places.groupBy("text_hash").agg(F.collect_list(F.struct("kind", "start", "end")).alias("added"))

    joined = documents.withColumns(by_format | {"known_hash": F.xxhash64(column)}).join(added, F.col("known_hash") == F.col("text_hash"), "left")

    def of(kind: str) -> Column:
        def span(s: Column, fits: bool) -> Column:
            return F.struct(F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), F.lit(fits).alias("by_format"))

        others = F.filter("added", lambda s: s["kind"] == kind)
        none = F.array().cast("array<struct<kind:string,start:int,end:int,by_format:boolean>>")
        fitting = F.transform(f"known_{kind}", lambda s: span(s, True))
        return F.array_sort(F.concat(fitting, F.coalesce(F.transform(others, lambda s: span(s, False)), none)))

    return joined.select(*(F.col(own[c]).alias(c) for c in columns), F.concat(*map(of, KINDS)).alias(to))


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names all."""
    def add(done: Column, s: Column) -> Column:
        # Within an earlier span: only its end may move on.
        gap = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.when(fresh, F.concat(done["text"], gap, F.lit("["), s["kind"], F.lit("]"))).otherwise(done["text"]).alias("text"))

    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    cut = F.aggregate(in_order, start, add, lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.lit(2**31 - 1))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def redact_documents(documents: DataFrame, text: str = "text", **trust) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind; all rows and columns stay."""
    plain, own = set_aside(documents)
    found = find_personal_data(plain, own[text], "spans", **trust)
    return found.withColumn(own[text], redact(F.col(own[text]), F.col("spans"))).select(plain.columns).toDF(*documents.columns)
