"""Category groups shown by the chat client.

The client lower-cases the raw category (without trimming) and looks it up in
a fixed alias list; anything else, including null and the empty string, falls
back to the "discover" group.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cased category alias -> display group, as the client maps them.
CATEGORY_ALIASES: dict[str, str] = {
    "music": "music",
    "movies": "movies",
    "movie": "movies",
    "books": "books",
    "book": "books",
    "games": "games",
    "gaming": "games",
    "e-commerce": "shopping",
    "shopping": "shopping",
    "products": "shopping",
    "food": "food",
    "restaurants": "food",
}

DEFAULT_GROUP = "discover"

GROUPS = ("music", "movies", "books", "games", "shopping", "food")


def _alias_map() -> Column:
    pairs = []
    for alias, group in CATEGORY_ALIASES.items():
        pairs += [F.lit(alias), F.lit(group)]
    return F.create_map(*pairs)


def canonical_group(raw: Column | str) -> Column:
    """Display group of a raw category string (lower-cased, untrimmed)."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(F.try_element_at(_alias_map(), F.lower(col)), F.lit(DEFAULT_GROUP))


def is_mapped_category(raw: Column | str) -> Column:
    """True when the lower-cased raw string is one of the known aliases."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.coalesce(F.lower(col).isin(list(CATEGORY_ALIASES)), F.lit(False))
