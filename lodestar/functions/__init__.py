"""Column expressions shared by the jobs; all of them run inside the JVM."""

from lodestar.functions.category import (
    CATEGORY_ALIASES,
    DEFAULT_GROUP,
    canonical_group,
    is_mapped_category,
)
from lodestar.functions.text import (
    BLANK_CLASS,
    first_set,
    first_upper,
    is_blank,
    is_set,
    normalise_action,
    strip_blank,
    terms,
)
from lodestar.functions.time import utc_day, utc_hour
from lodestar.functions.vectors import (
    all_finite,
    is_all_zero,
    l2_norm,
    scale_to_unit,
    usable_vector,
)

__all__ = [
    "BLANK_CLASS",
    "CATEGORY_ALIASES",
    "DEFAULT_GROUP",
    "all_finite",
    "canonical_group",
    "first_set",
    "first_upper",
    "is_all_zero",
    "is_blank",
    "is_mapped_category",
    "is_set",
    "l2_norm",
    "normalise_action",
    "scale_to_unit",
    "strip_blank",
    "terms",
    "usable_vector",
    "utc_day",
    "utc_hour",
]
