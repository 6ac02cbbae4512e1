"""Find benchmark passages in documents by Wu-Manber multi-pattern search over words.

A test string is a window of ``width`` consecutive words of a benchmark item; an item of fewer words is
one window. For each length of window there is a table of shifts: looking at a block of the last words
under a window, it tells how many words the window can move on before that block could end a test string.
Where it says zero, the hash of the block selects a bucket of test strings, and the words themselves
are compared.

All documents of a batch are searched side by side: each stretch of text is a lane with a position of
its own, and one array operation moves all lanes on.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import CARRIED, carry, documents, restore
from crashlens.llm.words import ALPHANUMERIC, Words, split_words, text_slices

WIDTH = 13
BLOCK_WORDS = 3
ITEMS_BYTES = 16 << 20
LANE_WORDS = 128
_TABLE_BITS = 20


def run_hashes(hashes: np.ndarray, last: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` words that end at each place of ``last``."""
    total = hashes[last - size + 1]
    for k in range(size - 2, -1, -1):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[last - k]
    return total * np.uint64(0xFF51AFD7ED558CCD)


class TestStrings:
    """The shift table and buckets for distinct test strings of one length."""

    def __init__(self, owners: dict[tuple[bytes, ...], list[int]]) -> None:
        tests = list(owners)
        self.length = len(tests[0])
        self.block = min(BLOCK_WORDS, self.length)
        flat = split_words(pa.array([b" ".join(t) for t in tests], pa.binary()).cast(pa.string()), ALPHANUMERIC).hashes()
        last = (np.arange(len(tests)) + 1) * self.length - 1
        self.shifts = np.full(1 << _TABLE_BITS, self.length - self.block + 1, np.int64)
        for rest in range(self.length - self.block + 1):
            np.minimum.at(self.shifts, self.slot(run_hashes(flat, last - rest, self.block)), rest)
        self.suffixes = np.unique(run_hashes(flat, last, self.block))
        whole = run_hashes(flat, last, self.length)
        order = np.argsort(whole)
        self.whole = whole[order]
        self.tests = [b" ".join(tests[i]) for i in order]
        self.owners = [owners[tests[i]] for i in order]

    @staticmethod
    def slot(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - _TABLE_BITS)

    def occurrences(self, words: Words, hashes: np.ndarray) -> Iterator[tuple[int, list[int]]]:
        """The first word of each occurrence and the items that hold the test string."""
        last = self.possible_ends(words.rows, hashes)
        wanted = run_hashes(hashes, last, self.length) if len(last) else hashes[:0]
        at = np.minimum(np.searchsorted(self.whole, wanted), len(self.whole) - 1)
        alike = self.whole[at] == wanted
        for end, test in zip(last[alike].tolist(), at[alike].tolist()):
            first = end - self.length + 1
            spans = zip(words.starts[first:end + 1].tolist(), words.ends[first:end + 1].tolist())
            if b" ".join([words.data[i:j].tobytes() for i, j in spans]) == self.tests[test]:
                yield first, self.owners[test]

    def possible_ends(self, rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Last words of windows that the shift table and the buckets leave."""
        begins = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]][:len(rows)])
        sizes = np.diff(np.r_[begins, len(rows)]) - self.length + 1
        begins, sizes = begins[sizes > 0] + self.length - 1, sizes[sizes > 0]
        lanes = -(-sizes // LANE_WORDS)
        nth = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        place = np.repeat(begins, lanes) + nth * LANE_WORDS
        stop = np.minimum(place + LANE_WORDS, np.repeat(begins + sizes, lanes))
        found = []
        while len(place):
            block = run_hashes(hashes, place, self.block)
            shift = self.shifts[self.slot(block)]
            ends = shift == 0
            if ends.any():
                at = np.minimum(np.searchsorted(self.suffixes, block[ends]), len(self.suffixes) - 1)
                found.append(place[ends][self.suffixes[at] == block[ends]])
            place = place + np.maximum(shift, 1)
            going = place < stop
            place, stop = place[going], stop[going]
        return np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)


def compile_tests(items: list[tuple[str | None, str | None]], width: int) -> tuple[list[TestStrings], list[str | None]]:
    """Test strings of each length, and the ids that their owners' numbers stand for."""
    by_length: dict[int, dict[tuple[bytes, ...], list[int]]] = {}
    for number, (_, text) in enumerate(items):
        words = split_words(pa.array([text], pa.string()), ALPHANUMERIC, lower=True)
        spelt = [words.data[i:j].tobytes() for i, j in zip(words.starts, words.ends)]
        size = min(width, len(spelt))
        for first in range(len(spelt) - size + 1 if spelt else 0):
            owners = by_length.setdefault(size, {}).setdefault(tuple(spelt[first:first + size]), [])
            if not owners or owners[-1] != number:
                owners.append(number)
    return [TestStrings(owners) for owners in by_length.values()], [item for item, _ in items]


def search_batch(batch: pa.RecordBatch, tests: list[TestStrings], ids: list[str | None]) -> pa.RecordBatch:
    """Add to each text's mask of hit words and its list of items what these tests find."""
    n_words, masks, found = [], [], []
    for first, part in text_slices(batch["text"]):
        words = split_words(part, ALPHANUMERIC, lower=True)
        hashes = words.hashes()
        change = np.zeros(len(hashes) + 1, np.int64)
        items: list[set[str]] = [set() for _ in range(len(part))]
        for strings in tests:
            for start, owners in strings.occurrences(words, hashes):
                change[start] += 1
                change[start + strings.length] -= 1
                items[words.rows[start]].update(ids[i] for i in owners if ids[i] is not None)
        hit = np.cumsum(change[:-1]) > 0
        begins = np.searchsorted(words.rows, np.arange(len(part) + 1))
        for row in range(len(part)):
            own = hit[begins[row]:begins[row + 1]]
            before = batch["hits"][first + row].as_py()
            if before:
                own = own | np.unpackbits(np.frombuffer(before, np.uint8), count=len(own)).astype(bool)
            n_words.append(len(own))
            masks.append(np.packbits(own).tobytes() if own.any() else b"")
            found.append(sorted(items[row] | set(batch["items"][first + row].as_py() or ())))
    n_hit = [int(np.bitwise_count(np.frombuffer(m, np.uint8)).sum()) for m in masks]
    return pa.RecordBatch.from_arrays(
        [batch[CARRIED], batch["text"], pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
         pa.array(masks, pa.binary()), pa.array(found, pa.list_(pa.string()))],
        [CARRIED, "text", "n_words", "n_hit", "hits", "items"])


def mark_benchmark_overlap(docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
                           item_column: str = "item_id", item_text_column: str = "text",
                           width: int = WIDTH, items_bytes: int = ITEMS_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside an occurrence), ``items`` (their ids) and ``contaminated``.

    Words are runs of digits, letters in lower case and everything outside ASCII. A document is
    contaminated if at least one in twenty of its words is hit. A null text has no words; items without
    words match nothing; an item without an id marks words but is not listed; repeated items count once.

    Items are compiled in parts of about ``items_bytes`` of text, and every document passes all parts in
    one stage, so neither the driver nor a task holds more than one part however large the benchmark is.
    """
    size = benchmark.agg(F.sum(F.octet_length(item_text_column))).first()[0] or 0
    parts = 1 + size // items_bytes
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    working = carry(docs, (text_column,), text=F.col(text_column), n_words=F.lit(0).cast("long"),
                    n_hit=F.lit(0).cast("long"), hits=F.lit(b""), items=F.array().cast("array<string>"))
    schema = working.schema

    def search(rows: list[tuple[str | None, str | None]]):
        compiled: list = []

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            compiled[:] = compiled or compile_tests(rows, width)
            for batch in batches:
                yield search_batch(batch, *compiled)
        return run

    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        working = working.mapInArrow(search([tuple(r) for r in own.collect()]), schema)
    results = {text_column: F.col("text"), "n_words": F.col("n_words"), "n_hit": F.col("n_hit"),
               "items": F.col("items"),
               "contaminated": (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))}
    return restore(working, docs.columns, **results)


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold passages of which benchmark items, and whether enough to leave them out."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    marked = mark_benchmark_overlap(documents(spark, base_dir).select("doc_id", "text"), benchmark)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated")
