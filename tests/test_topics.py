"""Request topics reach their quality, and the report adds up."""

import os
import tempfile

import numpy as np

from lodestar.operators.intake import parse_requests
from lodestar.plans import topics


def unit(v):
    return v / np.linalg.norm(v)


def test_topics_are_closer_than_all_requests(spark, data_dir):
    root, out = os.path.join(data_dir, "sf0.01"), tempfile.mkdtemp(prefix="topics-")
    topics.run_request_topics(spark, root, out)
    found = {r.query_id: (r.topic, r.typical) for r in spark.read.parquet(f"{out}/requests").collect()}
    raw = {r.query_id: r.embedding for r in spark.read.parquet(f"{root}/query_vectors.parquet").collect()}
    valid = {r.query_id: r for r in parse_requests(spark.read.parquet(f"{root}/requests.parquet")).where("valid").collect()}
    usable = {q: unit(np.array(v, float)) for q, v in raw.items() if q in valid and v and len(v) == 32 and np.isfinite(v).all() and np.any(v)}
    assert set(found) == set(usable)
    numbers = sorted({t for t, _ in found.values()})
    assert numbers == list(range(len(numbers))) and 2 <= len(numbers) <= 50
    means = {n: unit(np.mean([usable[q] for q, (t, _) in found.items() if t == n], axis=0)) for n in numbers}
    overall = unit(np.mean(list(usable.values()), axis=0))
    assert np.mean([v @ means[found[q][0]] - v @ overall for q, v in usable.items()]) >= 0.1
    for n in numbers:
        best = min((-round(float(usable[q] @ means[n]), 6), q) for q, (t, _) in found.items() if t == n)
        assert [q for q, (t, typical) in found.items() if t == n and typical] == [best[1]]
    report = {r.topic: r for r in spark.read.parquet(f"{out}/report").collect()}
    assert sum(r.requests for r in report.values()) == len(found) and all(0 <= r.engaged_share <= 1 for r in report.values())
    assert all(report[t].text == valid[q].text for q, (t, typical) in found.items() if typical)
