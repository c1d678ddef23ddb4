"""The learned encoder, catalogue releases and the export of user data."""

import json
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodestar.plans import catalog, release, user_data
from lodestar.sources.tables import SCHEMAS
from tables import at, vec, write_tables


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def letters(refused=()):
    """A stand-in for a model that fails on ``refused`` texts."""

    class Letters:
        def __repr__(self):
            return "Letters()"

        def load(self):
            def run(texts):
                assert not set(texts) & set(refused)
                return np.array([[t.count(c) for c in "abcd"] + [0.0] * 28 for t in texts])

            return run

    return Letters()


def track(i, name):
    return tuple({"item_id": i, "track_name": name, "category": "Movie", "added_at": at(0)}.get(f.name) for f in SCHEMAS["tracks"].fields)


def update(id, item, seconds, op, name=None):
    given = {"update_id": id, "item_id": item, "changed_at": at(seconds), "op": op, "track_name": name, "category": "music"}
    return tuple(given.get(f.name) for f in SCHEMAS["track_updates"].fields)


def test_a_release_encodes_only_what_has_no_fitting_vector(spark):
    tables = {
        "tracks": [track(1, "kept"), track(2, "gone"), track(3, "old"), track(4, "bare")],
        "track_vectors": [(i, vec(0.0, 2.0), at(50)) for i in (1, 2, 3)] + [(4, vec(), at(50))],
        "track_updates": [update(1, 2, 60, "delete"), update(2, 3, 60, "upsert", "aab"), update(2, 3, 60, "upsert", "aab"), update(3, 5, 70, "upsert", "d"), update(4, 1, 40, "upsert", "kept")],
    }
    out = tempfile.mkdtemp(prefix="release-")
    first = release.run_catalog_release(spark, write_tables(spark, tables), out, letters(refused=["kept ", "old "]))
    rows = {r.item_id: r for r in release.current_release(spark, out).collect()}
    assert {i: (r.track_name, r.category, r.encoded) for i, r in rows.items()} == {1: ("kept", "music", False), 3: ("aab", "music", True), 4: ("bare", "movies", True), 5: ("d", "music", True)}
    assert rows[1].unit[:2] == [0.0, 1.0] and np.allclose(rows[3].unit[:2], [2 / 5**0.5, 1 / 5**0.5])
    again = release.run_catalog_release(spark, write_tables(spark, tables), out, letters(refused=["aab ", "bare ", "d "]))
    assert again != first and sorted(map(str, release.current_release(spark, out).collect())) == sorted(map(str, rows.values()))


def test_a_release_has_every_current_item(spark, root):
    names = lambda df: sorted(map(str, df.select("item_id", "track_name").collect()))
    assert names(release.catalog_release(spark, root)) == names(catalog.catalog_current(spark, root))


def test_exported_records_read_back_exactly(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    root, out = odd if os.path.isdir(odd) else os.path.join(data_dir, "sf0.001"), tempfile.mkdtemp(prefix="export-")
    user_data.run_user_data_export(spark, root, out)
    exported = spark.read.parquet(out)
    assert exported.count() == exported.select("source", "id", "seq").distinct().count()
    for name, (_, key) in user_data.SOURCES.items():
        table = spark.read.schema(SCHEMAS[name]).parquet(f"{root}/{name}.parquet").dropDuplicates(key)
        read = exported.where(F.col("source") == name).select(F.from_json("record", SCHEMAS[name], {"timestampFormat": user_data.JSON["timestampFormat"]}).alias("r")).select("r.*")
        assert sorted(map(str, read.collect())) == sorted(map(str, table.collect()))
    record = json.loads(exported.where("source = 'query_vectors'").first().record)
    assert set(record) == {"query_id", "embedding", "encoded_at"} and not math.isnan(len(record))
    users = exported.groupBy("user_id").count().where("user_id is not null").orderBy(F.desc("count")).first()
    own = user_data.records_of(spark, out, users.user_id)
    assert own.count() == users["count"] and own.select("user_id").distinct().count() == 1
