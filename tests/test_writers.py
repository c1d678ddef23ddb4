"""Jobs that write tables, and encoders that are passed in."""

import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F
from lodestar.plans import  recommend


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_batch_recommendation_writes_its_tables_and_can_run_again(spark, root):
    paths = [os.path.join(tempfile.mkdtemp(prefix="batch-"), name) for name in ("quarantine", "hits", "responses")]

    def written():
        recommend.run_batch_recommend(spark, root, *paths)
        return [sorted(map(str, spark.read.parquet(p).collect())) for p in paths]

    bad, hits, answers = written()
    assert [bad, hits, answers] == written()
    assert spark.read.parquet(paths[0]).where("reason is null").isEmpty() and bad
    statuses = spark.read.parquet(paths[2])
    assert statuses.where("status = 'invalid'").count() == len(bad)
    assert statuses.select(F.sum(F.size("recommendations"))).first()[0] == len(hits)
