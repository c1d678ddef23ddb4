"""Publishing the next serving table after catalogue changes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.category import canonical_group
from lodestar.functions.vectors import is_all_zero, scale_to_unit, usable_vector
from lodestar.operators.catalog import current_catalog
from lodestar.plans.encoding import learned_encoder, plain_text, stored_text_vectors
from lodestar.session import scratch_path
from lodestar.sources.catalog import Tables
from lodestar.streaming.microbatch import read_text, write_text


def release_rows(t: Tables, encoder, store: str) -> DataFrame:
    """Every current item with a vector that fits its current text.

    A stored vector is kept if the item has not changed since it was built. All
    other items are encoded, but for texts whose vectors ``store`` already has.
    """
    usable = t.track_vectors.filter(usable_vector("embedding") & ~is_all_zero("embedding"))
    latest = usable.groupBy("item_id").agg(F.max_by("embedding", "built_at").alias("kept"), F.max("built_at").alias("built_at"))
    current = current_catalog(t.tracks, t.track_updates).select("item_id", "track_name", canonical_group("category").alias("category"), "updated_at", plain_text().alias("text"))
    joined = current.join(latest, "item_id", "left")
    fits = F.col("kept").isNotNull() & (F.col("updated_at").isNull() | (F.col("updated_at") <= F.col("built_at")))
    columns = ["item_id", "track_name", "category"]
    kept = joined.filter(fits).select(*columns, F.lit(False).alias("encoded"), scale_to_unit("kept").alias("unit"))
    outdated = stored_text_vectors(joined.filter(~fits).select(*columns, "text"), encoder, store)
    return kept.unionByName(outdated.select(*columns, F.lit(True).alias("encoded"), F.col("vec").alias("unit")))


def run_catalog_release(spark: SparkSession, root: str, out: str, encoder) -> str:
    """Write the release to a folder of its own below ``out``, then name it in ``out/current``.

    Readers open what ``current`` names, so they see the old release or the new
    one as a whole. Returns the new folder.
    """
    folder = f"{out}/releases/{uuid.uuid4().hex}"
    release_rows(Tables(spark, root), encoder, f"{out}/vectors").write.parquet(folder)
    write_text(spark, f"{out}/current", folder)
    return folder


def current_release(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(read_text(spark, f"{out}/current"))


def catalog_release(spark: SparkSession, root: str) -> DataFrame:
    """The release of the table folder, with an encoder learned from its stored vectors."""
    out = scratch_path(spark, "release")
    run_catalog_release(spark, root, out, learned_encoder(spark, root))
    return current_release(spark, out)
