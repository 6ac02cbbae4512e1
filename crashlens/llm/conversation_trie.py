r"""The openings that conversations share, as a prefix trie with the tokens that sharing saves.

A node is a distinct sequence of first turns. The trie is built by peeling: conversations are cut back from the
longest length to nothing, and at each length those that end there join the nodes that are left. Nodes with the same
turns become one, are counted, and lose their last turn.

Each conversation becomes a path of fixed-width keys, one per turn, in which a key stands for all turns up to it.
Equal paths are counted before they are shuffled, so a conversation that a third of all users had is one row. Sorted
paths put every subtree in one stretch; tasks peel a stretch each, in batches. Where a batch begins inside a node of
the one before, ``_seam`` takes back what both have counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.llm.frames import written

KEY, STEP = 16, 20  # bytes of a key, and of a key with its turn's number of words
ROOT = bytes(KEY)
IDS_PER_ROW = 1 << 14
_COUNTS = ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens")
_NODES = f"node binary, parent binary, depth long, {', '.join(f'{c} long' for c in _COUNTS)}, first binary, last binary"


def grouped_turns(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` (role, text) by ascending ``turn``, nulls first, then role and text.

    Null roles and texts are empty; repeated rows are turns of their own.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.select("conv_id", row.alias("row")).groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return rows.select("conv_id", F.transform("rows", lambda r: F.struct(r["role"], r["text"])).alias("turns"))


def _path(turns: Iterable[tuple[bytes, bytes]]) -> bytes:
    steps, key = [], ROOT
    for role, text in turns:
        key = hashlib.blake2b(b"%b%d:%b%b" % (key, len(role), role, text), digest_size=KEY).digest()
        # Bytes split at exactly the space and the control characters from tab to carriage return.
        steps.append(key + len(text.split()).to_bytes(STEP - KEY, "big"))
    return b"".join(steps)


def _paths(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        turns = batch.column("turns")
        ends = np.cumsum(turns.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
        flat = turns.flatten()
        roles, texts = (flat.field(i).cast(pa.binary()).fill_null(b"") for i in (0, 1))
        out = []
        for begin, end in zip([0, *ends], ends):
            out.append(_path(zip(roles[begin:end].to_pylist(), texts[begin:end].to_pylist())))
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(out, pa.binary()),
             pa.array([p[-STEP:][:KEY] or ROOT for p in out], pa.binary())], names=["conv_id", "path", "node"])


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """The key path of each conversation and the ``node`` at which it ends.

    ``conversations`` has one row per conversation: ``conv_id`` and ``turns``, an array of role and text. An array
    that is null or empty ends at the root. Rows with a null ``conv_id`` are left out, since a member is known by its id.
    """
    rows = conversations.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"), "turns")
    return rows.mapInArrow(_paths, "conv_id long, path binary, node binary")


def _shared(a: bytes, b: bytes) -> int:
    """How many first turns two paths share."""
    size = min(len(a), len(b)) // STEP * STEP
    differing = np.flatnonzero(np.frombuffer(a, np.uint8, size) != np.frombuffer(b, np.uint8, size))
    return int(differing[0] if len(differing) else size) // STEP


def _table(nodes: np.ndarray, parents: np.ndarray, depth: np.ndarray, counts: list[np.ndarray]) -> pa.RecordBatch:
    keys = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY), len(k), [None, pa.py_buffer(np.ascontiguousarray(k))])
            .cast(pa.binary()) for k in (nodes, parents)]
    none = pa.nulls(len(depth), pa.binary())
    values = [pa.array(c, pa.int64()) for c in (depth, *counts)]
    return pa.RecordBatch.from_arrays([*keys, *values, none, none],
                                      names=["node", "parent", "depth", *_COUNTS, "first", "last"])


class _Steps:
    """Keys and word counts by path and depth; the root has a zero key and no words."""

    def __init__(self, paths: list[bytes]):
        self.data = np.frombuffer(b"".join(bytes(STEP) + p for p in paths), np.uint8).reshape(-1, STEP)
        self.sizes = np.array([len(p) // STEP for p in paths])
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1

    def keys(self, rows: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        return self.data[self.starts[rows] + np.maximum(depth, 0), :KEY]

    def words(self, rows: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        return np.ascontiguousarray(self.data[self.starts[rows] + depth, KEY:]).view(">u4")[:, 0].astype(np.int64)


def peel(paths: list[bytes], members: np.ndarray, smallest: np.ndarray) -> pa.RecordBatch:
    """All nodes of the trie over sorted, distinct ``paths``, which stand for some conversations each."""
    steps = _Steps(paths)
    shared = np.array([-1, *map(_shared, paths, paths[1:])])
    by_size = np.argsort(steps.sizes, kind="stable")
    bounds = np.searchsorted(steps.sizes[by_size], np.arange(steps.sizes.max() + 2))
    # A node is known by its first path. Its counts: members, smallest id, children, leaves, saved words.
    alive, counts, levels = np.zeros(0, np.int64), [np.zeros(0, np.int64)] * 5, []
    for depth in range(int(steps.sizes.max()), -1, -1):
        ended = by_size[bounds[depth]:bounds[depth + 1]]
        rows = np.concatenate([alive, ended])
        order = np.argsort(rows, kind="stable")
        none, is_child = np.zeros(len(ended), np.int64), np.ones(len(alive), np.int64)
        both = [np.concatenate(pair)[order] for pair in zip(
            (counts[0], counts[1], is_child, counts[3], counts[4]), (members[ended], smallest[ended], none, none, none))]
        rows = rows[order]
        begins = np.flatnonzero(shared[rows] < depth)
        alive = rows[begins]
        counts = [(np.minimum if i == 1 else np.add).reduceat(c, begins) for i, c in enumerate(both)]
        counts[3] = np.where(counts[2] == 0, 1, counts[3])
        counts[4] = counts[4] + (counts[0] - 1) * steps.words(alive, depth)
        levels.append((steps.keys(alive, depth), steps.keys(alive, depth - 1), np.full(len(alive), depth), *counts))
    nodes, parents, depths, *totals = (np.concatenate(column) for column in zip(*levels))
    return _table(nodes, parents, depths, totals)


def _seam(before: bytes, path: bytes) -> pa.RecordBatch:
    """What to add to the nodes that two neighbouring paths share, if each was peeled without the other.

    Both sides counted these nodes as children and left out the words of one member; and the last path before the
    seam took its end for a leaf, even if the next path goes on from there.
    """
    size = _shared(before, path)
    steps, depth = _Steps([path]), np.arange(size + 1)
    rows = np.zeros(size + 1, np.int64)
    leaves = np.full(size + 1, -1 if len(before) == size * STEP else 0)
    unknown = np.full(size + 1, np.iinfo(np.int64).max)
    words = np.cumsum(steps.words(rows, depth)[::-1])[::-1]
    return _table(steps.keys(rows, depth), steps.keys(rows, depth - 1), depth,
                  [rows, unknown, np.where(depth < size, -1, 0), leaves, words])


def _peel_stretch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = last = None
    for batch in batches:
        if batch.num_rows:
            paths = batch.column("path").to_pylist()
            yield peel(paths, *(batch.column(c).to_numpy() for c in ("n", "smallest")))
            if last is not None:
                yield _seam(last, paths[0])
            first, last = paths[0] if first is None else first, paths[-1]
    if last is not None:
        ends = {"first": [first], "last": [last]}
        yield pa.RecordBatch.from_arrays(
            [pa.array(ends.get(name, [None]), pa.binary() if kind == "binary" else pa.int64())
             for name, kind in (c.split() for c in _NODES.split(", "))], names=[c.split()[0] for c in _NODES.split(", ")])


def _join_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        for row in batch.to_pylist():
            if last is not None:
                yield _seam(last, row["first"])
            last = row["last"]


def trie_nodes(paths: DataFrame) -> DataFrame:
    """One row per node of the trie over ``conversation_paths``.

    ``node``, ``parent`` and ``depth`` place it; ``conv_id`` is its smallest member and ``parent_conv_id`` that of its
    parent. ``n_convs`` counts members, ``n_children`` and ``n_leaves`` the nodes right below it and the childless ones
    in its subtree. ``saved_tokens`` is what the subtree saves if each node's last text is processed once instead
    of once per member, in words. An id that comes twice counts twice. No conversations give no nodes.
    """
    distinct = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("conv_id").alias("smallest"))
    peeled = written(distinct.repartitionByRange("path").sortWithinPartitions("path").mapInArrow(_peel_stretch, _NODES),
                     "trie-nodes")
    # One row per task, in the order of their stretches.
    stretches = peeled.filter("first IS NOT NULL").select("first", "last").repartition(1).sortWithinPartitions("first")
    parts = peeled.filter("first IS NULL").unionByName(stretches.mapInArrow(_join_stretches, _NODES))
    nodes = parts.groupBy("node", "parent", "depth").agg(
        *[(F.min if c == "conv_id" else F.sum)(c).alias(c) for c in _COUNTS])
    # The root may have a child per conversation, so its id is handed down as a value and not by a join.
    root = paths.agg(F.min("conv_id")).first()[0]
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = nodes.filter("depth <= 1").withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.lit(root).cast("long")))
    return nodes.filter("depth > 1").join(above, "parent").unionByName(top)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, digest = None, None
    for batch in batches:
        done = []
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if own == node:
                digest.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, digest.hexdigest()))
            node, digest = own, hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.string())],
                                      names=["node", "ends_sha256"])


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node at which conversations end: the SHA-256 of their ids, ascending and joined by commas.

    Ids are packed into rows of up to 16,384 first, which are hashed one after another, so even a node at which a
    third of all conversations end needs little memory.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    packed = paths.groupBy("node", F.floor(F.col("conv_id") / IDS_PER_ROW).alias("range")).agg(F.array_join(ids, ",").alias("ids"))
    return packed.repartition("node").sortWithinPartitions("node", "range").select("node", "ids").mapInArrow(
        _digests, "node binary, ends_sha256 string")


def shared_openings(conversations: DataFrame) -> DataFrame:
    """The trie over ``conversations`` (``conv_id``, ``turns``), with a digest of the conversations that end at each node."""
    paths = written(conversation_paths(conversations), "conversation-paths")
    ends = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    return trie_nodes(paths).join(end_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", ends.alias("ends_sha256"),
        F.hex("node").alias("node"))
