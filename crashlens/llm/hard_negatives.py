r"""Hard negatives for training an embedding model, found with packed R-trees.

For an anchor, the rows of its own label with the highest inner products are positives. Hard negatives of a positive
have another label and score nearly as high: within a window that the positive's score sets.

Rows are packed by sort-tile-recursive. Spark sorts each label by its widest coordinate and cuts it into packs of a
bounded size. Each becomes a tree, which cuts its rows further, coordinate by coordinate, down to small leaves with
bounding boxes. An anchor's coordinates and a box give an interval for every product, and their sums bound all inner
products in the leaf. Leaves are visited best first; those outside the score window or strictly below the k-th best
score so far are skipped. Nothing else is, so the result is exact.

Anchors are packed as well, and every pack of anchors meets every tree of the labels that it looks for. Neither the
driver nor a task ever holds more than a few packs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.llm.frames import quoted, written

TREE_ROWS, LEAF_ROWS, ANCHOR_ROWS, TREES_KEPT = 8_192, 128, 1_024, 8
FAR = 1 << 62
_FOUND = "anchor_id long, positive_score long, id long, score long"


def _packer(most_rows: int, kind: str) -> Callable:
    """Bundle runs of rows with one label, as they come, into packs of up to ``most_rows``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            if batch.num_rows:
                vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                rows = [batch.column("id").to_numpy(), batch.column("label").to_numpy(), vectors.astype(kind)]
                kept = rows if kept is None else [np.concatenate(pair) for pair in zip(kept, rows)]
                *full, last = _runs(kept[1], most_rows)
                yield _packed(kept, full)
                kept = [column[last[0]:] for column in kept]
        if kept is not None:
            yield _packed(kept, _runs(kept[1], most_rows))
    return run


def _runs(labels: np.ndarray, most_rows: int) -> list[tuple[int, int]]:
    edges = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    return [(at, min(at + most_rows, end)) for begin, end in zip(edges, edges[1:]) for at in range(begin, end, most_rows)]


def _packed(rows: list[np.ndarray], runs: list[tuple[int, int]]) -> pa.RecordBatch:
    ids, labels, vectors = rows
    return pa.RecordBatch.from_arrays(
        [pa.array([int(labels[a]) for a, _ in runs], pa.int64()), pa.array([ids[a:b].tobytes() for a, b in runs], pa.binary()),
         pa.array([vectors[a:b].tobytes() for a, b in runs], pa.binary())], names=["label", "ids", "vectors"])


def packed(rows: DataFrame, most_rows: int, kind: str, order: Column) -> DataFrame:
    """Rows of ``id``, ``label`` and ``vector`` as packs of one label each, neighbours in ``order`` together."""
    keys = ["label", order, "id"]
    packs = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        _packer(most_rows, kind), "label long, ids binary, vectors binary")
    return packs.withColumn("pack", F.xxhash64("ids", "vectors"))


def tiles(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> list[np.ndarray]:
    """Sort-tile-recursive: slabs along the widest coordinate, each cut again, until a tile is a leaf."""
    leaves, uncut = [], [np.arange(len(vectors))]
    while uncut:
        tile = uncut.pop()
        count = -(-len(tile) // leaf_rows)
        if count <= 1:
            leaves.append(tile)
            continue
        own = vectors[tile]
        order = np.argsort(own[:, np.argmax(np.ptp(own, axis=0))], kind="stable")
        uncut += np.array_split(tile[order], max(2, round(count ** 0.5)))
    return leaves


class Tree:
    """The leaves of one pack with their bounding boxes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        leaves = tiles(vectors)
        self.ids, self.vectors = [ids[leaf] for leaf in leaves], [vectors[leaf] for leaf in leaves]
        self.low, self.high = (np.array([f(v, axis=0) for v in self.vectors]) for f in (np.min, np.max))

    def intervals(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bounds of the inner products of each anchor with the rows of each leaf."""
        up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
        return up @ self.low.T + down @ self.high.T, up @ self.high.T + down @ self.low.T

    def best(self, ids: np.ndarray, anchors: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> np.ndarray:
        """The ``k`` best rows of each query, as columns of query number, row id and score.

        Query ``q`` asks for scores from ``low[q]`` to ``high[q]`` with anchor ``own[q]``. Of equal scores the smaller
        id is better. Rows with the anchor's own id are left out.
        """
        least, most = self.intervals(anchors)
        kth, found = low.copy(), np.zeros((3, 0), np.int64)
        for leaf in np.argsort(-most.max(axis=0), kind="stable"):
            asking = np.flatnonzero((most[own, leaf] >= kth) & (least[own, leaf] <= high))
            if not len(asking):
                continue
            used, place = np.unique(own[asking], return_inverse=True)
            scores = (anchors[used] @ self.vectors[leaf].T).astype(np.int64)[place]
            fits = (scores >= kth[asking, None]) & (scores <= high[asking, None])
            q, row = np.nonzero(fits & (self.ids[leaf] != ids[own[asking], None]))
            new = np.stack([asking[q], self.ids[leaf][row], scores[q, row]])
            changed = np.isin(found[0], new[0])
            better = first_of_each(np.concatenate([found[:, changed], new], axis=1), k)
            last = np.flatnonzero(better[0, k - 1:] == better[0, :max(0, better.shape[1] - k + 1)]) + k - 1
            kth[better[0, last]] = better[2, last]
            found = np.concatenate([found[:, ~changed], better], axis=1)
        return found


def first_of_each(found: np.ndarray, k: int) -> np.ndarray:
    """The first ``k`` columns of each query by falling score, then id."""
    found = found[:, np.lexsort((found[1], -found[2], found[0]))]
    begins = np.flatnonzero(np.diff(found[0], prepend=-1))
    return found[:, np.arange(found.shape[1]) - np.repeat(begins, np.diff([*begins, found.shape[1]])) < k]


def _searcher(size: int, kind: str, k: int, window: tuple[int, int] | None) -> Callable:
    """Search trees for anchors; with a ``window``, their vectors go on with the scores of their positives."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[int, Tree] = {}
        for batch in batches:
            for row in range(batch.num_rows):
                ids, anchors, pack, tree_ids, vectors = (batch.column(c)[row].as_py() for c in (
                    "anchor_ids", "anchors", "pack", "ids", "vectors"))
                if pack not in trees:
                    if len(trees) == TREES_KEPT:
                        trees.clear()
                    trees[pack] = Tree(np.frombuffer(tree_ids, np.int64), np.frombuffer(vectors, kind).reshape(-1, size))
                ids = np.frombuffer(ids, np.int64)
                anchors = np.frombuffer(anchors, kind).reshape(len(ids), -1)
                anchors, given = np.ascontiguousarray(anchors[:, :size]), anchors[:, size:].astype(np.int64)
                if window is None:
                    own, scores = np.arange(len(ids)), np.zeros(len(ids), np.int64)
                    low, high = np.full(len(ids), -FAR), np.full(len(ids), FAR)
                else:
                    own, scores = np.unique(np.stack([np.repeat(np.arange(len(ids)), given.shape[1]), given.ravel()]), axis=1)
                    low, high = -(-window[0] * scores // 100), window[1] * scores // 100
                found = trees[pack].best(ids, anchors, own, low, high, k)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (
                    ids[own[found[0]]], scores[found[0]], found[1], found[2])], names=["anchor_id", "positive_score", "id", "score"])
    return run


def _search(anchors: DataFrame, trees: DataFrame, same_label: bool, search: Callable, k: int) -> DataFrame:
    """The ``k`` best rows over all trees, with their ``rank``, for each anchor and score of a positive."""
    # Two trees a group, as each group gets its own copy of the anchors.
    groups = max(1, -(-trees.count() // 2))
    asked = anchors.select(F.col("label").alias("anchor_label"), F.col("ids").alias("anchor_ids"), F.col("vectors").alias("anchors"),
                           F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("tree_group"))
    grouped = trees.withColumn("tree_group", F.pmod("pack", F.lit(groups)).cast("int"))
    same = F.col("label") == F.col("anchor_label")
    # Spark takes the copied anchors for few and would broadcast them through the driver.
    pairs = asked.join(grouped.hint("merge"), "tree_group").filter(same if same_label else ~same)
    found = pairs.select("anchor_ids", "anchors", "pack", "ids", "vectors").mapInArrow(search, _FOUND)
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _extent(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    low = high = np.zeros(0)
    for batch in batches:
        for size, own in _by_size(batch.column("vector")):
            pad = lambda v, n: np.pad(v, (0, max(0, n - len(v))))
            low, high = (f(pad(v, size), pad(g(own, axis=0), len(v))) for v, f, g in (
                (low, np.minimum, np.min), (high, np.maximum, np.max)))
    yield pa.RecordBatch.from_arrays([pa.array(range(len(low)), pa.int32()), pa.array(low, pa.float64()), pa.array(high, pa.float64())],
                                     names=["place", "low", "high"])


def _by_size(vectors: pa.ListArray) -> Iterator[tuple[int, np.ndarray]]:
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes > 0]):
        own = vectors.filter(pa.array(sizes == size))
        yield int(size), own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), size)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        window: tuple[int, int] = (50, 95), scale: int = 256, id_column: str = "vec_id",
                        label_column: str = "label", vector_column: str = "embedding") -> DataFrame:
    """The hardest negatives of each anchor's best positives, by rank.

    ``anchors`` says which rows are anchors. Scores are inner products of the components times ``scale``, rounded
    down. A negative's score lies between two percentages (``window``) of its positive's; a positive whose score is
    negative has none. Of equal scores the row with the smaller id comes first.

    Rows with a null id, label, vector or component take no part, nor do those with an infinite component or NaN.
    Shorter vectors go on with zeros. Rows that repeat an id count each, but an anchor is searched once, with its smallest
    label and vector, and its own id is never an answer. Vectors so large that scores leave 63 bits end the job.
    """
    vector = F.transform(F.col(quoted(vector_column)).cast("array<double>"), lambda x: F.floor(x * scale))
    broken = F.exists(F.col(quoted(vector_column)).cast("array<double>"),
                      lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.filter(F.col(quoted(id_column)).isNotNull() & F.col(quoted(label_column)).isNotNull()
                          & F.col(quoted(vector_column)).isNotNull() & ~broken).select(
        F.col(quoted(id_column)).cast("long").alias("id"), F.col(quoted(label_column)).cast("long").alias("label"),
        vector.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    # One row per coordinate.
    extent = rows.select("vector").mapInArrow(_extent, "place int, low double, high double").groupBy("place").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).orderBy("place").collect() or [(0, 0.0, 0.0)]
    size, widest = len(extent), max(extent, key=lambda r: r[2] - r[1])[0]
    largest = sum(max(-low, high) ** 2 for _, low, high in extent)
    if largest >= FAR / 100:
        raise ValueError("the vectors are too large for scores of 63 bits; use a smaller scale")
    # Doubles are fast, and exact for whole numbers up to 2^53.
    kind = "f8" if largest < 1 << 53 else "i8"
    missing = F.array_repeat(F.lit(0).cast("long"), F.lit(size) - F.size("vector"))
    rows = rows.withColumn("vector", F.when(F.size("vector") < size, F.concat("vector", missing)).otherwise(F.col("vector")))
    order = F.col("vector")[widest]
    trees = written(packed(rows.select("id", "label", "vector"), TREE_ROWS, kind, order), "trees")
    asking = rows.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    near = written(_search(packed(asking, ANCHOR_ROWS, kind, order), trees, True, _searcher(size, kind, positives, None), positives)
                   .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # An anchor with fewer positives repeats one, so that all of its rows are equally long.
    scores = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_score").alias("scores"))
    padded = F.concat("vector", "scores", F.array_repeat(F.col("scores")[0], F.lit(positives) - F.size("scores")))
    windows = packed(asking.join(scores, "id").select("id", "label", padded.alias("vector")), ANCHOR_ROWS, kind, order)
    hard = _search(windows, trees, False, _searcher(size, kind, negatives, window), negatives)
    return near.join(hard.withColumnRenamed("id", "negative_id"), ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score"))
