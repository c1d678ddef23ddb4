"""Exact cosine scoring of query vectors against item vectors, in blocks.

The reference behaviour is "score the query against every item, sort, keep
k". On Spark the all-pairs product is split into blocks of queries. A task
holds one block and streams the items past it, so it never holds more items
than one Arrow batch. Each task returns, per query, only what the caller asked
for:

* ``top``  - the best ``min(k, N)`` items (per query, optionally per item
  group);
* ``all``  - every pair with its score (the all-pairs score table);
* ``self`` - for queries that are items themselves, how many items rank
  before the query's own item and how many tie with it.

Scores are cosine similarities of unit vectors, in double, rounded to six
decimals before any ranking, so ties are broken on ``item_id`` and the result
does not depend on summation order or block layout. Single precision is used
only to pass over items that cannot reach a query's worst kept score.

Vectors may come as they are stored, in single precision and of any length; the
task scales them. That halves what is shuffled, compared with unit vectors.
Both sides are written to the shuffle once, packed into large binary values;
the task of each block fetches all items from there. So disk use grows with the
rows, not with the number of blocks. Blocks are large (131,072 queries), and
there are no more of them than cores while they all fit. Where few queries meet
many items, items are split instead, and the best of each item block are ranked
once more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 131_072
ITEMS_PER_BLOCK = 4_194_304
#: Items whose titles and the like a task holds at most, to name the best ones.
ITEMS_PER_ANSWER = 16_777_216
#: Named hits that leave the task together.
ROWS_AT_ONCE = 65_536
#: Queries and items of one matrix product; its result stays in the processor's cache.
TILE, SCORE_CHUNK = 256, 4096
SCORE_DECIMALS = 6
#: Compressed items that are shown to a block of queries at once.
PACK_BYTES = 16 * 2**20
#: Partitions over which the groups of items are spread.
GROUP_PARTS = 8
#: Rows that a candidate costs in the last ranking, compared with a shuffled item.
CANDIDATE_COST = 8


def _top_entries(scores: np.ndarray, kvec: np.ndarray):
    """Row and column indices of the best ``kvec[r]`` entries of each row.

    Order inside a row: score descending, then column ascending (columns are
    sorted by item id). Exact under ties: every entry equal to the cut-off
    value takes part in the final ordering.
    """
    n = scores.shape[1]
    out_r, out_c = [], []
    capped = np.minimum(kvec, n)
    for kv in np.unique(capped):
        kv = int(kv)
        if kv <= 0:
            continue
        rows = np.nonzero(capped == kv)[0]
        sub = scores[rows]
        if kv < n:
            thr = -np.partition(-sub, kv - 1, axis=1)[:, kv - 1]
            rr, cc = np.nonzero(sub >= thr[:, None])
        else:
            rr, cc = np.indices(sub.shape).reshape(2, -1)
        vals = sub[rr, cc]
        order = np.lexsort((cc, -vals, rr))
        rr, cc = rr[order], cc[order]
        pos = np.arange(len(rr)) - np.searchsorted(rr, rr, side="left")
        keep = pos < kv
        out_r.append(rows[rr[keep]])
        out_c.append(cc[keep])
    if not out_r:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    return np.concatenate(out_r), np.concatenate(out_c)


class Best:
    """The best ``k`` items so far of each of some queries: score descending, then item id ascending."""

    def __init__(self, k: np.ndarray):
        self.k = k
        self.kept = (np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0))
        self.new: list[tuple] = []
        self.waiting = 0
        #: Score and id of a query's last item once it has k; others must come before it.
        self.floor = np.where(k > 0, -np.inf, np.inf)
        self.last = np.full(len(k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        floor = self.floor[rows]
        better = (scores > floor) | ((scores == floor) & (ids < self.last[rows]))
        self.new.append((rows[better].astype(np.int32), ids[better], scores[better]))
        self.waiting += int(better.sum())
        if 2 * self.waiting > len(self.kept[0]):
            self.settle()

    def settle(self) -> None:
        if not self.waiting:
            self.new = []
            return
        rows, ids, scores = (np.concatenate(x) for x in zip(self.kept, *self.new))
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        keep = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < self.k[rows]
        rows, ids, scores = self.kept = (rows[keep], ids[keep], scores[keep])
        self.new, self.waiting = [], 0
        held = np.bincount(rows, minlength=len(self.k))
        full = np.flatnonzero((held >= self.k) & (self.k > 0))
        ends = np.cumsum(held)[full] - 1
        self.floor[full], self.last[full] = scores[ends], ids[ends]

    def ranked(self, qids: np.ndarray) -> dict[str, np.ndarray]:
        self.settle()
        rows, ids, scores = self.kept
        place = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") + 1
        return {"qid": qids[rows], "iid": ids, "score": scores, "k": self.k[rows].astype(np.int32), "rank": place.astype(np.int32)}


def column(parts: list[pa.RecordBatch], name: str) -> np.ndarray:
    return np.concatenate([p.column(name).to_numpy(zero_copy_only=False) for p in parts])


def matrix(parts: list[pa.RecordBatch], width: int) -> np.ndarray:
    """Vectors in double; those in single precision are scaled to unit length."""
    rows = np.concatenate([p.column("vec").flatten().to_numpy(zero_copy_only=False).reshape(-1, width) for p in parts])
    if rows.dtype == np.float64:
        return rows
    rows = rows.astype(np.float64)
    # Summed in the order of ``scale_to_unit``, so that both give the same numbers.
    squares = np.zeros(len(rows))
    for place in range(width):
        squares += rows[:, place] ** 2
    return rows / np.sqrt(np.where(squares == 0, 1.0, squares))[:, None]


class _Vectors:
    """Rows of unit vectors in double and single precision."""

    def __init__(self, exact: np.ndarray):
        self.exact, self.rough = exact, exact.astype(np.float32)
        self.lengths = np.sqrt(np.einsum("ij,ij->i", exact, exact))

    def __getitem__(self, rows) -> _Vectors:
        part = object.__new__(_Vectors)
        part.exact, part.rough, part.lengths = self.exact[rows], self.rough[rows], self.lengths[rows]
        return part


def _reaching(queries: _Vectors, items: _Vectors, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Rows, columns and scores of the pairs that score ``floor[row]`` or more; None if they are many.

    Single precision finds them, with room for its largest error and for the
    rounding; double precision decides.
    """
    width = queries.exact.shape[1]
    room = 10.0**-SCORE_DECIMALS + (width + 8) * 2.0**-23 * queries.lengths * items.lengths.max(initial=0.0)
    found = np.flatnonzero(queries.rough @ items.rough.T >= (floor - room).astype(np.float32)[:, None])
    pairs = len(floor) * len(items.exact)
    if len(found) > pairs // max(8, width // 4):
        return None
    rows, columns = np.divmod(found, len(items.exact))
    scores = np.round(np.einsum("ij,ij->i", queries.exact[rows], items.exact[columns]), SCORE_DECIMALS)
    reached = scores >= floor[rows]
    return rows[reached], columns[reached], scores[reached]


def _scores(queries: _Vectors, items: _Vectors) -> np.ndarray:
    return np.round(queries.exact @ items.exact.T, SCORE_DECIMALS)


class _Scorer:
    """A block of queries that items are shown to, some at a time."""

    def __init__(self, asked: list[pa.RecordBatch], dim: int, chunk: int):
        self.qids, self.vectors, self.dim, self.chunk = column(asked, "id"), _Vectors(matrix(asked, dim)), dim, chunk
        self.tiles = [slice(lo, lo + TILE) for lo in range(0, len(self.qids), TILE)]
        self.parts = [self.vectors[t] for t in self.tiles]

    def add(self, shown: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, vectors = column([shown], "id"), _Vectors(matrix([shown], self.dim))
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        for lo in range(0, len(ids), self.chunk):
            part = slice(lo, lo + self.chunk)
            yield from self.score(ids[part], vectors[part])

    def score(self, ids: np.ndarray, items: _Vectors) -> Iterator[pa.RecordBatch]:
        raise NotImplementedError

    def finish(self) -> Iterator[pa.RecordBatch]:
        return iter(())


class _Everything(_Scorer):
    def score(self, ids, items):
        for tile, queries in zip(self.tiles, self.parts):
            qids = self.qids[tile]
            yield pa.record_batch({"qid": np.repeat(qids, len(ids)), "iid": np.tile(ids, len(qids)), "score": _scores(queries, items).reshape(-1)})


class _OwnRank(_Scorer):
    def __init__(self, *args):
        super().__init__(*args)
        self.own = np.round(self.vectors.lengths**2, SCORE_DECIMALS)
        self.better, self.twins = np.zeros(len(self.qids), np.int64), np.zeros(len(self.qids), np.int64)

    def score(self, ids, items):
        for tile, queries in zip(self.tiles, self.parts):
            own, qids = self.own[tile], self.qids[tile]
            found = _reaching(queries, items, own)
            if found is None:
                scores = _scores(queries, items)
                rows, columns = np.nonzero(scores >= own[:, None])
                found = rows, columns, scores[rows, columns]
            rows, columns, scores = found
            equal = scores == own[rows]
            before = ~equal | (ids[columns] < qids[rows])
            self.better[tile] += np.bincount(rows[before], minlength=len(qids))
            self.twins[tile] += np.bincount(rows[equal & (ids[columns] != qids[rows])], minlength=len(qids))
        return iter(())

    def finish(self):
        yield pa.record_batch({"qid": self.qids, "better": self.better, "twins": self.twins})


class _Nearest(_Scorer):
    def __init__(self, asked: list[pa.RecordBatch], dim: int, chunk: int, exclude_self: bool, with_group: bool):
        super().__init__(asked, dim, chunk)
        k = column(asked, "k").astype(np.int64)
        self.best = [Best(k[t]) for t in self.tiles]
        self.exclude_self = exclude_self
        self.group = [asked[0].column("grp")[0].as_py()] if with_group else []

    def score(self, ids, items):
        for tile, queries, best in zip(self.tiles, self.parts, self.best):
            meet(queries, self.qids[tile], best, ids, items, self.exclude_self)
        return iter(())

    def finish(self):
        for tile, best in zip(self.tiles, self.best):
            found = best.ranked(self.qids[tile])
            yield pa.record_batch(found | {"grp": pa.array(self.group * len(found["qid"]), pa.string()) for _ in self.group})


def _places(among: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``ids`` stands in the sorted array ``among``: places in ``ids`` and in ``among``."""
    first = np.searchsorted(among, ids)
    times = np.searchsorted(among, ids, side="right") - first
    of = np.repeat(np.arange(len(ids)), times)
    return of, np.arange(len(of)) + np.repeat(first - np.cumsum(times) + times, times)


class _Unseen(_Nearest):
    """Leaves out the items that each query lists in ``seen``."""

    def __init__(self, asked: list[pa.RecordBatch], dim: int, chunk: int):
        super().__init__(asked, dim, chunk, False, False)
        seen = np.concatenate([p.column("seen").flatten().to_numpy(zero_copy_only=False) for p in asked])
        ends = np.concatenate([[0], np.cumsum(np.concatenate([p.column("seen").value_lengths().to_numpy(zero_copy_only=False) for p in asked]))])
        #: Seen items in order, and the rows of the tile that have seen them.
        self.seen = []
        for tile in self.tiles:
            bounds = ends[tile.start : tile.stop + 1]
            own, rows = seen[bounds[0] : bounds[-1]], np.repeat(np.arange(len(bounds) - 1, dtype=np.int16), np.diff(bounds))
            order = np.argsort(own, kind="stable")
            self.seen.append((own[order], rows[order]))

    def score(self, ids, items):
        for queries, best, (seen, of) in zip(self.parts, self.best, self.seen):
            column, at = _places(seen, ids)
            row = of[at].astype(np.int64)
            found = _reaching(queries, items, best.floor)
            if found is None:
                scores = _scores(queries, items)
                scores[row, column] = -np.inf
                rows, columns = _top_entries(scores, best.k)
                unseen = scores[rows, columns] > -np.inf
                found = rows, columns, scores[rows, columns]
            else:
                unseen = ~np.isin(found[0] * len(ids) + found[1], row * len(ids) + column)
            rows, columns, scores = (x[unseen] for x in found)
            best.add(rows, ids[columns], scores)
        return iter(())


class _Named(_Nearest):
    """Returns the best items with what else is known about them.

    That waits compressed until they are known, and is then read part by part.
    """

    def __init__(self, asked: list[pa.RecordBatch], dim: int, chunk: int, of_items: list[str]):
        super().__init__(asked, dim, chunk, False, False)
        self.of_items, self.about = of_items, []

    def add(self, shown):
        about, sink = shown.select(["id", *self.of_items]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, about.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
            writer.write_batch(about)
        self.about.append(sink.getvalue())
        yield from super().add(shown)

    def finish(self):
        # Each column is let go as soon as it is in order of the items.
        parts = [self.best.pop(0).ranked(self.qids[tile]) for tile in self.tiles]
        order = np.argsort(np.concatenate([p["iid"] for p in parts]), kind="stable")
        found = {name: np.concatenate([p.pop(name) for p in parts])[order] for name in [*parts[0]]}
        for packed in self.about:
            for about in pa.ipc.open_stream(packed):
                ids = about.column("id").to_numpy()
                of, at = _places(found["iid"], ids)
                for lo in range(0, len(of), ROWS_AT_ONCE):
                    part = slice(lo, lo + ROWS_AT_ONCE)
                    named = about.select(self.of_items).take(pa.array(of[part]))
                    yield pa.record_batch({name: values[at[part]] for name, values in found.items()} | {name: named.column(name) for name in self.of_items})


class _Answers(_Nearest):
    """Returns each query in one row, its best items in a list with what else is known about them."""

    def __init__(self, asked: list[pa.RecordBatch], dim: int, chunk: int, of_queries: list[str], of_items: list[str], each: str | None):
        super().__init__(asked, dim, chunk, False, False)
        #: Best items by the value of the column ``each``.
        self.each, self.bests = each, {} if each else {None: self.best}
        self.asked, self.of_items = pa.Table.from_batches(asked).select(["id", *of_queries]).rename_columns(["qid", *of_queries]), of_items
        self.shown: list[pa.RecordBatch] = []

    def add(self, shown):
        shown = shown.filter(shown.column("id").is_valid())
        self.shown.append(shown.select(["id", *self.of_items]))
        if self.each is None:
            yield from super().add(shown)
            return
        values = shown.column(self.each)
        for value in values.unique():
            self.best = self.bests.setdefault(value.as_py(), [Best(best.k) for best in self.best])
            yield from super().add(shown.filter(pc.equal(values, value)))

    def finish(self):
        items = pa.Table.from_batches(self.shown).combine_chunks()
        ids = items.column("id").to_numpy()
        order = np.argsort(ids, kind="stable")
        ids, items = ids[order], items.select(self.of_items)
        for tile, *bests in zip(self.tiles, *(self.bests or {None: self.best}).values()):
            for best in bests:
                best.settle()
            rows, iids, scores = (np.concatenate(x) for x in zip(*(best.kept for best in bests)))
            if len(bests) > 1:
                first = np.lexsort((iids, -scores, rows))
                rows, iids, scores = rows[first], iids[first], scores[first]
            place = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") + 1
            about = items.take(pa.array(order[np.searchsorted(ids, iids)])).combine_chunks()
            fields = {"rank": pa.array(place, pa.int32()), "iid": pa.array(iids), "score": pa.array(scores)}
            fields |= {name: pa.concat_arrays(about.column(name).chunks or [pa.array([], about.schema.field(name).type)]) for name in self.of_items}
            ends = np.cumsum(np.bincount(rows, minlength=len(bests[0].k)))
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), pa.StructArray.from_arrays([*fields.values()], [*fields]))
            yield from self.asked.slice(tile.start, TILE).append_column("found", lists).combine_chunks().to_batches()


def meet(queries: _Vectors, qids: np.ndarray, best: Best, ids: np.ndarray, items: _Vectors, exclude_self: bool = False, rows: np.ndarray | None = None) -> None:
    """Let ``best`` keep what it needs of items in order of their ids; ``rows`` are the places of ``queries`` in it, if not all."""
    k, floor = (best.k, best.floor) if rows is None else (best.k[rows], best.floor[rows])
    found = _reaching(queries, items, floor)
    if found is None:
        scores = _scores(queries, items)
        if exclude_self:
            scores[qids[:, None] == ids[None, :]] = -np.inf
        row, place = _top_entries(scores, k)
        found = row, place, scores[row, place]
    row, place, scores = found
    if exclude_self:
        other = qids[row] != ids[place]
        row, place, scores = row[other], place[other], scores[other]
    best.add(row if rows is None else rows[row], ids[place], scores)


def _runs(batch: pa.RecordBatch, with_group: bool) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows with one ``part`` (and ``grp``), with these values."""
    parts = column([batch], "part")
    changes = np.diff(parts) != 0
    if with_group:
        changes |= np.diff(batch.column("grp").dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)) != 0
    rest = batch.drop_columns(["part", "grp"] if with_group else ["part"])
    for lo, hi in pairwise([0, *(np.flatnonzero(changes) + 1).tolist(), len(parts)]):
        if hi > lo:
            yield (int(parts[lo]), batch.column("grp")[lo].as_py() if with_group else None), rest.slice(lo, hi - lo)


def _packed(rows: DataFrame, name: str, with_group: bool = False, most: float = math.inf) -> DataFrame:
    """``part, grp, <name>``: neighbouring rows of one part and group in one compressed binary value.

    A value ends when it has ``most`` bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, sink, writer = None, None, None

        def written() -> pa.RecordBatch:
            writer.close()
            return pa.record_batch({"part": pa.array([own[0]], pa.int32()), "grp": pa.array([own[1]], pa.string()), name: pa.array([sink.getvalue().to_pybytes()], pa.binary())})

        for batch in batches:
            for key, part in _runs(batch, with_group):
                if writer is not None and (key != own or sink.tell() >= most):
                    yield written()
                    writer = None
                if writer is None:
                    own, sink = key, pa.BufferOutputStream()
                    writer = pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="lz4"))
                writer.write_batch(part)
        if writer is not None:
            yield written()

    return rows.mapInArrow(run, f"part int, grp string, {name} binary")


def _unpacked(value: pa.BinaryScalar) -> pa.ipc.RecordBatchStreamReader:
    return pa.ipc.open_stream(value.as_buffer())


def _past_queries(start: Callable, with_group: bool) -> Callable:
    """Shows items to what ``start`` makes of the queries that they are paired with."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorers = {}
        for batch in batches:
            for row in range(batch.num_rows):
                key = batch.column("block")[row].as_py(), batch.column("grp")[row].as_py()
                if key not in scorers:
                    asked = list(_unpacked(batch.column("queries")[row]))
                    if with_group:
                        asked = [a.append_column("grp", pa.array([key[1]] * len(a), pa.string())) for a in asked]
                    scorers[key] = start(asked)
                for shown in _unpacked(batch.column("items")[row]):
                    yield from scorers[key].add(shown)
        for key in list(scorers):
            yield from scorers.pop(key).finish()

    return run


def _layout(n_q: int, n_i: int, cores: int, queries_per_block: int, items_per_block: int) -> tuple[int, int]:
    """Numbers of query blocks and of item blocks.

    There are at least as many pairs of them as cores. Either side can be
    split for that; the cheaper one is, by the rows to be shuffled.
    """
    p, m = max(1, math.ceil(n_q / queries_per_block)), max(1, math.ceil(n_i / items_per_block))
    more = math.ceil(cores / (p * m))
    # Whole rounds of equal tasks, where each block meets all items.
    split = min(math.ceil(p / cores) * cores if m == 1 else p * more, max(p, n_q))
    if more > 1 and p * n_i + m * more * n_q * CANDIDATE_COST < split * n_i:
        return p, m * more
    return split, m


def blocked(
    queries: DataFrame,
    items: DataFrame,
    start: Callable,
    schema: str,
    *,
    queries_per_block: int = QUERIES_PER_BLOCK,
    items_per_block: int = ITEMS_PER_BLOCK,
    max_queries: int | None = None,
    max_items: int | None = None,
    with_group: bool = False,
    order: tuple[str, ...] = (),
) -> tuple[DataFrame, int]:
    """Show all items to every block of queries; also returns the number of item blocks.

    ``queries`` must have a long ``qid`` column and ``items`` a long ``iid``
    column; both are called ``id`` in the task. ``start`` takes the Arrow
    batches of a block's queries and returns an object that is shown the items
    (``add``) and asked for the rest of its rows (``finish``). With
    ``with_group``, a block's items are of one ``grp``, which the queries get
    too. ``order`` sorts the items of a block. ``max_queries`` / ``max_items``
    are upper bounds of the row counts (for example the row counts of the source
    tables, which Parquet keeps in its footers); without them both sides are
    counted.
    """
    # Fresh aliases keep the two sides apart when both come from one plan
    # (items scored against themselves).
    q = queries.select([F.col(c).alias("id" if c == "qid" else c) for c in queries.columns])
    i = items.select([F.col(c).alias("id" if c == "iid" else c) for c in items.columns])
    if max_queries is None:
        q = q.persist(StorageLevel.MEMORY_AND_DISK)
        max_queries = q.count()
    if max_items is None:
        i = i.persist(StorageLevel.MEMORY_AND_DISK)
        max_items = i.count()
    p, m = _layout(max_queries, max_items, queries.sparkSession.sparkContext.defaultParallelism, queries_per_block, items_per_block)

    def dealt(rows: DataFrame, parts: int) -> DataFrame:
        return rows.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))

    asked = _packed(dealt(q, p).repartitionById(p, F.col("part")), "queries").select(F.col("part").alias("block"), "queries")
    if order:
        i = i.repartitionByRange(*order, "id")
    keys = (["part"] if m > 1 else []) + (["grp"] if with_group else []) + list(order)
    shown = dealt(i, m)
    shown = _packed(shown.sortWithinPartitions(*keys) if keys else shown, "items", with_group, PACK_BYTES)
    shown = shown.repartition(GROUP_PARTS * m, "part", "grp") if with_group else shown.repartitionById(m, F.col("part"))
    # Each pair of partitions is a task, which fetches both; a broadcast would leave one task for all queries.
    pairs = shown.hint("shuffle_replicate_nl").crossJoin(asked)
    return pairs.select("block", "grp", "queries", "items").mapInArrow(_past_queries(start, with_group), schema), m


def _scored(
    queries: DataFrame, items: DataFrame, *, mode: str = "top", dim: int = 32, with_group: bool = False,
    exclude_self: bool = False, chunk: int = SCORE_CHUNK, **block_args,
) -> tuple[DataFrame, int]:
    if mode == "top":
        start = lambda asked: _Nearest(asked, dim, chunk, exclude_self, with_group)
        schema = "qid long, iid long, score double, k int, rank int" + (", grp string" if with_group else "")
    elif mode == "self":
        start, schema = lambda asked: _OwnRank(asked, dim, chunk), "qid long, better long, twins long"
    else:
        start, schema = lambda asked: _Everything(asked, dim, chunk), "qid long, iid long, score double"
    qcols = ["qid", "vec"] + (["k"] if mode == "top" else [])
    icols = ["iid", "vec"] + (["grp"] if with_group else [])
    return blocked(queries.select(*qcols), items.select(*icols), start, schema, with_group=with_group, **block_args)


def score_blocks(queries: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Score ``queries(qid, vec[, k])`` against ``items(iid, vec[, grp])``.

    Vectors are ``array<double>`` of unit length, or ``array<float>`` of any
    length; a zero vector scores 0 against everything. See the module docstring for ``mode``.
    Returns ``qid, iid, score[, k][, grp]`` (or ``qid, better, twins`` for
    ``self``), not yet ranked across item blocks.
    """
    return _scored(queries, items, **options)[0].drop("rank")


def rank_candidates(candidates: DataFrame, k: F.Column | int, partition_cols=("qid",)) -> DataFrame:
    """Global rank of block candidates: score descending, then smaller id.

    ``k`` is a literal or a column carried on the candidate rows. Returns the
    candidates with ``rank`` (from 1) and only ranks ``1..k``.
    """
    w = Window.partitionBy(*partition_cols).orderBy(F.col("score").desc(), F.col("iid").asc())
    kcol = F.lit(k) if isinstance(k, int) else k
    ranked = candidates.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= kcol)


def ranked_over_blocks(ranked: DataFrame, item_blocks: int, partition_cols=("qid",)) -> DataFrame:
    """Candidates with a ``rank`` in their item block, ranked over all of them; a single block is ranked already."""
    return ranked if item_blocks == 1 else rank_candidates(ranked, F.col("k"), partition_cols)


def top_k(
    queries: DataFrame,
    items: DataFrame,
    *,
    with_group: bool = False,
    dim: int = 32,
    **block_args,
) -> DataFrame:
    """Exact top-k per query (per item group with ``with_group``).

    ``queries(qid, vec, k)``, ``items(iid, vec[, grp])``. Returns
    ``qid, rank, iid, score[, grp]`` with ranks ``1..k``.
    """
    ranked, item_blocks = _scored(queries, items, dim=dim, with_group=with_group, **block_args)
    ranked = ranked_over_blocks(ranked, item_blocks, ("qid", "grp") if with_group else ("qid",))
    cols = ["qid", "rank", "iid", "score"] + (["grp"] if with_group else [])
    return ranked.select(*[F.col(c) if c != "rank" else F.col("rank").cast("int") for c in cols])


def unseen_top_k(queries: DataFrame, items: DataFrame, *, dim: int = 32, chunk: int = SCORE_CHUNK, **block_args) -> DataFrame:
    """Exact top-k among the items that are not in the query's list ``seen``.

    ``queries(qid, vec, k, seen)``, ``items(iid, vec)``. Returns ``qid, rank, iid, score``.
    """
    ranked = blocked(
        queries.select("qid", "vec", "k", "seen"), items.select("iid", "vec"), lambda asked: _Unseen(asked, dim, chunk),
        "qid long, iid long, score double, k int, rank int", **block_args,
    )
    return ranked_over_blocks(*ranked).select("qid", F.col("rank").cast("int").alias("rank"), "iid", "score")


def named_top_k(queries: DataFrame, items: DataFrame, *, dim: int = 32, chunk: int = SCORE_CHUNK, items_per_block: int = ITEMS_PER_ANSWER, **block_args) -> DataFrame:
    """Exact top-k with the further columns of ``items``, so that hits need no shuffle to get them.

    ``queries(qid, vec, k)``, ``items(iid, vec, ...)``. Returns ``qid, rank, iid,
    score`` and the further columns.
    """
    of_items = [c for c in items.columns if c not in ("iid", "vec")]
    schema = ", ".join(["qid long, iid long, score double, k int, rank int", *(f"{c} {items.schema[c].dataType.simpleString()}" for c in of_items)])
    start = lambda asked: _Named(asked, dim, chunk, of_items)
    ranked = blocked(queries.select("qid", "vec", "k"), items, start, schema, items_per_block=items_per_block, **block_args)
    return ranked_over_blocks(*ranked).select("qid", F.col("rank").cast("int").alias("rank"), "iid", "score", *of_items)


def answer_lists(queries: DataFrame, items: DataFrame, *, dim: int = 32, chunk: int = SCORE_CHUNK, items_per_block: int = ITEMS_PER_ANSWER, each: str | None = None, **block_args) -> DataFrame:
    """Exact top-k in one row for each query, so that hits need no shuffle to be titled or gathered.

    ``queries(qid, vec, k)`` and ``items(iid, vec)`` may have further columns.
    Returns ``qid, found`` and the further columns of ``queries`` with ``k``;
    ``found`` lists ``rank, iid, score`` and the further columns of ``items``,
    best first. It is empty for ``k = 0`` and where there are no items. With
    ``each``, a column of ``items`` without nulls, it has at least the best
    ``k`` items of every value of this column.
    """
    of_queries, of_items = ([c for c in rows.columns if c not in ("qid", "iid", "vec")] for rows in (queries, items))
    entry = {"rank": "int", "iid": "bigint", "score": "double"} | {c: items.schema[c].dataType.simpleString() for c in of_items}
    schema = ", ".join(["qid bigint", *(f"{c} {queries.schema[c].dataType.simpleString()}" for c in of_queries)])
    schema += f", found array<struct<{', '.join(f'{c}: {kind}' for c, kind in entry.items())}>>"
    # A row without an id lets queries meet a block of items even where there are none.
    nothing = queries.sparkSession.range(1).select(
        *((F.array_repeat(F.lit(0.0), dim) if c == "vec" else F.lit(None)).cast(items.schema[c].dataType).alias(c) for c in items.columns)
    )
    start = lambda asked: _Answers(asked, dim, chunk, of_queries, of_items, each)
    found, item_blocks = blocked(queries, items.unionByName(nothing), start, schema, items_per_block=items_per_block, **block_args)
    if item_blocks == 1:
        return found
    place = F.transform("found", lambda x: F.struct((-x["score"]).alias("order"), x["iid"].alias("iid"), x.alias("hit")))
    merged = found.withColumn("found", place).groupBy("qid").agg(*(F.first(c).alias(c) for c in of_queries), F.array_sort(F.flatten(F.collect_list("found"))).alias("found"))
    ranked = F.transform(F.col("found") if each else F.slice("found", F.lit(1), F.col("k")), lambda x, i: F.struct((i + 1).alias("rank"), *(x["hit"][c].alias(c) for c in entry if c != "rank")))
    return merged.withColumn("found", ranked)
