"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint has a bit set where over half of the document's shingle hashes have it set. Two documents
are linked if their fingerprints differ in at most ``max_bits`` bits, and groups are what links connect.

Equal fingerprints are one entry, so copies cost nothing beyond their count. The 64 bits are cut into
``max_bits + 2`` blocks: two fingerprints within reach agree on two blocks at least, and meet in the
bucket of those two. Within a bucket, a table holds each fingerprint's distances to reference fingerprints
(pivots). By the triangle inequality, two entries whose distances to any pivot differ by more than
``max_bits`` cannot be linked; what survives is checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import connected_components
from crashlens.llm.frames import documents, written

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = np.random.default_rng(11).integers(0, 2**64, 16, dtype=np.uint64)
_SMALL_BUCKET = 16
_BITS_AT_ONCE = 200_000


def shingle_hashes(text: str | None, width: int) -> list[int]:
    """XXH64 (seed 42) of each run of ``width`` lower-case words; of all words where there are fewer."""
    words = (text or "").encode().lower().split()
    if not words:
        return []
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    digest = xxhash.xxh64_intdigest
    return [digest(joined[start:end - 1], 42) for start, end in zip([0, *ends], ends[min(width, len(words)) - 1:])]


def majority_bits(hashes: list[int]) -> int:
    counts = np.zeros(64, np.int64)
    values = np.array(hashes, ">u8")
    for low in range(0, len(values), _BITS_AT_ONCE):
        part = values[low:low + _BITS_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text_column: str, width: int, **kept) -> DataFrame:
    """The columns ``kept`` and ``fingerprint``, a 64-bit number; zero for a text without words."""
    working = docs.select(*[c.alias(n) for n, c in kept.items()], F.col(text_column).alias("text_to_hash"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [majority_bits(shingle_hashes(t.as_py(), width)) for t in batch["text_to_hash"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())],
                                             [*batch.schema.names[:-1], "fingerprint"])

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in working.schema[:-1])
    return working.mapInArrow(run, f"{types}, fingerprint long")


def within(a: np.ndarray, b: np.ndarray, table_a: np.ndarray, table_b: np.ndarray, max_bits: int) -> np.ndarray:
    """Places where the pivots leave a chance and the fingerprints differ in at most ``max_bits`` bits."""
    chance = np.flatnonzero(np.abs(table_a - table_b).max(axis=-1) <= max_bits)
    a = a[chance] if np.ndim(a) else a
    return chance[np.bitwise_count(a ^ b[chance]) <= max_bits]


def bucket_links(values: np.ndarray, table: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect all that is connected in a large bucket, at most one per entry.

    Each entry reached takes what is in its reach out of the rest, so a dense group is used up at once.
    """
    rest = np.arange(len(values))
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            near = within(values[i], values[rest], table[i], table[rest], max_bits)
            if len(near):
                yield np.full(len(near), values[i]), values[rest[near]]
                reached.extend(rest[near].tolist())
                rest = np.delete(rest, near)


def links_of_buckets(keys: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between entries with equal keys; ``keys`` are in order."""
    table = np.bitwise_count(values[:, None] ^ PIVOTS).astype(np.int8)
    firsts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    sizes = np.diff(np.r_[firsts, len(keys)])
    small = np.repeat(sizes <= _SMALL_BUCKET, sizes)
    left, right = [], []
    for step in range(1, _SMALL_BUCKET):
        pairs = np.flatnonzero((keys[step:] == keys[:-step]) & small[step:])
        if not len(pairs):
            break
        near = pairs[within(values[pairs], values[pairs + step], table[pairs], table[pairs + step], max_bits)]
        left.append(values[near])
        right.append(values[near + step])
    for first, size in zip(firsts[sizes > _SMALL_BUCKET], sizes[sizes > _SMALL_BUCKET]):
        for a, b in bucket_links(values[first:first + size], table[first:first + size], max_bits):
            left.append(a)
            right.append(b)
    return (np.concatenate(left), np.concatenate(right)) if left else (values[:0], values[:0])


def fingerprint_links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``a``, ``b``) that connect every two of the distinct fingerprints within reach of each other."""
    blocks = max_bits + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) | ((1 << edges[j + 1]) - (1 << edges[j]))
             for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in signed])).alias("pair", "key"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, values = np.zeros(0, "i8,i8"), np.zeros(0, np.uint64)
        for batch in batches:
            more = np.zeros(len(batch), "i8,i8")
            more["f0"], more["f1"] = batch["pair"].to_numpy(), batch["key"].to_numpy()
            keys = np.concatenate([keys, more])
            values = np.concatenate([values, batch["fingerprint"].to_numpy().view(np.uint64)])
            # The last bucket may go on in the next batch.
            open_from = int(np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])[-1]) if len(keys) else 0
            yield linked(keys[:open_from], values[:open_from])
            keys, values = keys[open_from:], values[open_from:]
        yield linked(keys, values)

    def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        a, b = links_of_buckets(keys, values, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return keyed.repartition("pair", "key").sortWithinPartitions("pair", "key").mapInArrow(run, "a long, b long")


def group_by_fingerprint(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Per row: its id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest id in its group.

    A null or blank text has fingerprint zero and is linked like any other. Repeated rows stay. Null ids
    never name a group unless all ids in it are null. A table without rows gives one without rows.
    """
    marked = written(fingerprints(docs, text_column, width, id=F.col(id_column)), "fingerprints")
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = rooted.join(named, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group: that with the smallest id. Rows without an id are all kept."""
    groups = group_by_fingerprint(docs.select(id_column, text_column), id_column, text_column, width, max_bits)
    first = groups.filter(F.col(id_column) == F.col("component_id")).select(id_column)
    return (docs.join(first, id_column, "left_semi").dropDuplicates([id_column])
            .unionAll(docs.filter(F.col(id_column).isNull())))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and group of near copies of every document."""
    return group_by_fingerprint(documents(spark, base_dir))
