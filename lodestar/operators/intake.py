"""Request intake: raw JSON request bodies -> typed, validated requests.

The server accepts ``{"text": string, "k": int}`` with ``k`` defaulting to 5.
Bodies are parsed once into Spark's VARIANT type, so the JSON type of every
field (string, integer, decimal, boolean, null) can be checked on the JVM
side without a Python parser:

* ``text`` must be a JSON string; it is kept exactly as decoded.
* ``k`` is 5 when absent, the value when it is a JSON integer or a string of
  decimal digits, and invalid otherwise (null, fractional, boolean, ...).
* A request is valid when the body is a JSON object, ``text`` is a string and
  ``k >= 0``. ``reason`` names the first failing check: ``bad_json``,
  ``bad_text`` or ``bad_k``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_K = 5

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

INTAKE_COLUMNS = (
    "query_id",
    "user_id",
    "conv_id",
    "ts",
    "received_at",
    "text",
    "k",
    "valid",
    "reason",
)


def _parsed_fields(body: Column) -> dict[str, Column]:
    # The parser ignores what follows a complete value, so the body is read as
    # the first element of a list whose second one must be there, and the last.
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(', "end"]')))
    whole = F.try_variant_get(listed, "$[1]", "string").eqNullSafe("end") & F.variant_get(listed, "$[2]", "variant").isNull()
    v = F.variant_get(listed, "$[0]", "variant")
    is_object = whole & F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    text_v = F.variant_get(v, "$.text", "variant")
    text_type = F.schema_of_variant(text_v)
    k_v = F.variant_get(v, "$.k", "variant")
    k_type = F.schema_of_variant(k_v)
    k_str = F.try_variant_get(v, "$.k", "string")
    text = F.when(is_object & (text_type == F.lit("STRING")), F.variant_get(v, "$.text", "string"))
    k = (
        F.when(~is_object, F.lit(None).cast("int"))
        .when(k_v.isNull(), F.lit(DEFAULT_K))
        .when(k_type.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$.k", "int"))
        .when((k_type == F.lit("STRING")) & k_str.rlike(r"^[0-9]+\z"), k_str.try_cast("int"))
    )
    return {"is_object": is_object, "text": text, "k": k}


def parse_requests(requests: DataFrame) -> DataFrame:
    """One typed row per distinct ``query_id`` with ``valid`` and ``reason``.

    Repeated log rows of one ``query_id`` are retries of the same request, so
    they are reduced to one row first (a partial aggregation on the key).
    """
    distinct = requests.dropDuplicates(["query_id"])
    f = _parsed_fields(F.col("body"))
    parsed = distinct.select(
        "query_id",
        "user_id",
        "conv_id",
        "ts",
        "received_at",
        f["is_object"].alias("_is_object"),
        f["text"].alias("text"),
        f["k"].alias("k"),
    )
    reason = (
        F.when(~F.col("_is_object"), F.lit("bad_json"))
        .when(F.col("text").isNull(), F.lit("bad_text"))
        .when(F.col("k").isNull() | (F.col("k") < 0), F.lit("bad_k"))
    )
    return parsed.select(
        "query_id",
        "user_id",
        "conv_id",
        "ts",
        "received_at",
        "text",
        "k",
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Valid requests only: ``query_id, user_id, conv_id, ts, received_at, text, k``."""
    return parse_requests(requests).filter("valid").drop("valid", "reason")
