"""String expressions: blank tests, display fallbacks and term splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (tab, newline, no-break space, ideographic space, ...)
# plus the byte-order mark, which editors and clients leave in pasted text.
BLANK_CLASS = r"[\p{IsWhite_Space}\x{FEFF}]"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_blank(col: Column | str) -> Column:
    """Null, empty, or only white space / byte-order marks."""
    c = _c(col)
    return c.isNull() | c.rlike(f"^{BLANK_CLASS}*$")


def strip_blank(col: Column | str) -> Column:
    """Remove white space and byte-order marks at both ends."""
    return F.regexp_replace(_c(col), f"^{BLANK_CLASS}+|{BLANK_CLASS}+$", "")


def is_set(col: Column | str) -> Column:
    """Neither null nor the empty string (a single space is set)."""
    c = _c(col)
    return c.isNotNull() & (c != F.lit(""))


def first_set(*cols: Column | str, default: Column | str | None = None) -> Column:
    """First argument that is set, else ``default`` (a literal or column)."""
    branches = None
    for col in cols:
        c = _c(col)
        branches = F.when(is_set(c), c) if branches is None else branches.when(is_set(c), c)
    if default is None:
        return branches
    dflt = F.lit(default) if isinstance(default, str) else default
    return branches.otherwise(dflt)


def first_upper(col: Column | str) -> Column:
    """Upper-case the first character only; the rest stays as it is."""
    c = _c(col)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.substring(c, 2, 2147483647))


def normalise_action(col: Column | str) -> Column:
    """Telemetry action name compared after lower-casing and '-' -> '_'."""
    return F.translate(F.lower(_c(col)), "-", "_")


def terms(col: Column | str) -> Column:
    """Lower-cased runs of a-z and 0-9; every other character separates."""
    pieces = F.split(F.lower(F.coalesce(_c(col), F.lit(""))), "[^a-z0-9]+")
    return F.filter(pieces, lambda t: t != F.lit(""))
