"""Small made-up documents with the odd rows that real corpora have."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, kept string, size int, spans string, word string"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("river stone amber cloud marble willow ember frost meadow lantern".split()) + draw.choice("abcdefgh") for _ in range(words))


def texts() -> list[str | None]:
    return [
        None, "", "   \n\t", "a", "x" * 30_000, prose(1, 20_000), prose(2, 90), prose(2, 90), prose(2, 89) + " end",
        "Café 漢字 🎉   Ünï", "one two", "...", "\n".join([prose(3, 12)] * 9), prose(4, 300) + " " + prose(2, 90),
    ]


def documents(spark):
    """Null and repeated ids, a repeated row, and extra columns named like results."""
    rows = [(i if i != 3 else None, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, None, 0.5, "yes", 7, "", "w") for i, t in enumerate(texts())]
    rows += [rows[6], (5, prose(9, 60), "en", "s1", None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
