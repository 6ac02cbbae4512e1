"""Remove passages that an earlier document already holds.

A passage repeats if a window of ``width`` consecutive words starts in more than one document. The
document with the smallest id keeps it; every other document loses each word that such a window
covers. The work takes two steps:

1. Confirm. Blocks of neighbouring documents send the distinct hashes of their windows to the task
   that owns each hash range, and learn which of them an earlier block holds too. A phrase that a third
   of all documents share costs one hash per block, not one per document.
2. Locate. Each block compiles the phrases confirmed for it into Aho-Corasick automata, in shards of
   bounded size, and streams all its documents through them to find every occurrence.

Window hashes keep 48 bits besides the owner's number, so two different windows among n are confused
with odds of about n / 2^48 / owners; one per ten billion windows or so.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.blocks import with_blocks
from crashlens.llm.frames import CARRIED, carry, documents, restore, with_carried
from crashlens.llm.words import mixed, split_words, text_slices, window_hashes

WIDTH = 13
BLOCK_BYTES = 6 << 20
SHARD_PHRASES = 20_000
_KEPT_BYTES = 6
# A word is spelt with three letters of 64; each position has letters of its own, so matches begin at words.
_LETTERS = 64
_OTHER_WORD = 1
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def packed(hashes: np.ndarray) -> bytes:
    """The upper 48 bits of each hash."""
    return np.ascontiguousarray(hashes).view(np.uint8).reshape(-1, 8)[:, 8 - _KEPT_BYTES:].tobytes()


def unpacked(parts: list[bytes]) -> np.ndarray:
    short = np.frombuffer(b"".join(parts), np.uint8).reshape(-1, _KEPT_BYTES)
    wide = np.zeros((len(short), 8), np.uint8)
    wide[:, 8 - _KEPT_BYTES:] = short
    return wide.view(np.uint64).ravel()


def block_windows(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes and their rows, window hashes and whether each window lies in one text."""
    hashes, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for first, part in text_slices(texts):
        words = split_words(part)
        hashes.append(words.hashes())
        rows.append(words.rows + first)
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    return hashes, rows, *window_hashes(hashes, rows, width)


def owner_of(hashes: np.ndarray, owners: int) -> np.ndarray:
    """The task that compares a hash; it depends on the bits that are not sent, too."""
    return ((mixed(hashes) >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)


def distinct_values(values: np.ndarray) -> np.ndarray:
    ranked = np.sort(values)
    return ranked[np.r_[True, ranked[1:] != ranked[:-1]][:len(ranked)]]


def spelt(numbers: np.ndarray) -> np.ndarray:
    """Three letters for each word number."""
    return np.stack([numbers // _LETTERS**2 + 64, numbers // _LETTERS % _LETTERS + 1024,
                     numbers % _LETTERS + 2048], axis=-1).astype(np.uint32)


def sent_hashes(block: pa.Table, width: int, owners: int) -> pa.Table:
    """The distinct window hashes of a block, one row per owner."""
    *_, windows, whole = block_windows(block["text"], width)
    distinct = distinct_values(windows[whole])
    owner = owner_of(distinct, owners)
    order = np.argsort(owner, kind="stable")
    numbers, firsts = np.unique(owner[order], return_index=True)
    parts = np.split(distinct[order], firsts[1:]) if len(numbers) else []
    return pa.table({"owner": pa.array(numbers.astype(np.int32)),
                     "block": pa.array([block["block"][0].as_py()] * len(numbers), pa.int32()),
                     "hashes": pa.array([packed(p) for p in parts], pa.binary())})


def seen_earlier(owned: pa.Table) -> pa.Table:
    """For each block, the hashes that a block with a smaller number sent as well."""
    owned = owned.sort_by("block")
    parts = owned["hashes"].to_pylist()
    hashes = unpacked(parts)
    sender = np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) // _KEPT_BYTES for p in parts])
    order = np.argsort(hashes, kind="stable")
    again = np.zeros(len(hashes), bool)
    ranked = hashes[order]
    again[order[1:]] = ranked[1:] == ranked[:-1]
    cuts = np.searchsorted(sender[again], np.arange(1, len(parts)))
    found = [packed(p) for p in np.split(hashes[again], cuts)]
    return pa.table({"block": owned["block"], "hashes": pa.array(found, pa.binary())})


def keeper_of_windows(windows: np.ndarray, whole: np.ndarray, rows: np.ndarray, ids: np.ndarray,
                      seen: np.ndarray) -> np.ndarray:
    """For each window, the id of the document in this block that keeps it.

    It is below all ids where an earlier block has the window, and above all ids where no other
    document has it.
    """
    keeper = np.full(len(windows), np.iinfo(np.int64).max)
    places = np.flatnonzero(whole)
    if not len(places):
        return keeper
    short = windows[places] & ~np.uint64((1 << (64 - 8 * _KEPT_BYTES)) - 1)
    order = np.lexsort((ids[rows[places]], windows[places]))
    ranked = windows[places][order]
    first = np.r_[True, ranked[1:] != ranked[:-1]]
    keeper[places[order]] = ids[rows[places]][order][first][np.cumsum(first) - 1]
    if len(seen):
        seen = np.sort(seen)
        at = np.minimum(np.searchsorted(seen, short), len(seen) - 1)
        keeper[places[seen[at] == short]] = np.iinfo(np.int64).min
    return keeper


def phrase_starts(repeated: np.ndarray, width: int) -> np.ndarray:
    """Windows that together cover the same words as all ``repeated`` ones: every ``width``-th of a run and its last."""
    edges = np.diff(np.r_[0, repeated.astype(np.int8), 0])
    begins, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    places = np.flatnonzero(repeated)
    run = np.repeat(np.arange(len(begins)), ends - begins)
    return places[((places - begins[run]) % width == 0) | (places == ends[run] - 1)]


def covered_words(hashes: np.ndarray, rows: np.ndarray, ids: np.ndarray, phrases: np.ndarray,
                  keeper: np.ndarray, width: int) -> np.ndarray:
    """Stream all texts through automata of the phrases; mark the words of every occurrence to remove.

    Words are spelt with few letters, so that no state of an automaton has many branches.
    """
    change = np.zeros(len(hashes) + 1, np.int64)
    begins = np.searchsorted(rows, np.arange(len(ids) + 1))
    for low in range(0, len(phrases), SHARD_PHRASES):
        shard = phrases[low:low + SHARD_PHRASES]
        spans = hashes[shard[:, None] + np.arange(width)]
        alphabet = distinct_values(spans.ravel())
        automaton = ahocorasick.Automaton()
        text, size = spelt(np.searchsorted(alphabet, spans)).tobytes().decode("utf-32-le"), 3 * width
        for i, keeps in enumerate(keeper[shard].tolist()):
            automaton.add_word(text[i * size:(i + 1) * size], keeps)
        automaton.make_automaton()
        at = np.minimum(np.searchsorted(alphabet, hashes), len(alphabet) - 1)
        known = alphabet[at] == hashes
        letters = spelt(at)
        letters[~known] = _OTHER_WORD
        for row in distinct_values(rows[known]).tolist():
            start, own = int(begins[row]), int(ids[row])
            stream = letters[start:begins[row + 1]].tobytes().decode("utf-32-le")
            last = [end for end, keeps in automaton.iter(stream) if keeps < own]
            if last:
                stops = np.asarray(last) // 3 + start + 1
                np.add.at(change, stops - width, 1)
                np.add.at(change, stops, -1)
    return np.cumsum(change[:-1]) > 0


def cut_out(text: bytes, gone: list[bool]) -> bytes:
    """A text without the words marked ``gone``, its other white space as it was.

    Only within a line, the gap behind a cut passage goes too, since the one before it stays.
    """
    kept, at, cutting = [], 0, False
    for word, cut in zip(_WORD.finditer(text), gone):
        if cut and not cutting:
            kept.append(text[at:word.start()])
        elif cutting and not cut:
            gap = text[at:word.start()]
            within_line = b"\n" not in gap and (not kept[-1] or kept[-1][-1:].isspace())
            kept.append(b"" if within_line else gap)
            at = word.start()
        if cut:
            at = word.end()
        cutting = cut
    return b"".join([*kept, text[at:]])


def without_passages(block: pa.Table, seen: pa.Table, width: int) -> pa.Table:
    """The documents of a block with their repeated passages cut out."""
    block = block.combine_chunks()
    hashes, rows, windows, whole = block_windows(block["text"], width)
    ids = block["id"].to_numpy()
    keeper = keeper_of_windows(windows, whole, rows, ids, unpacked(seen["hashes"].to_pylist()))
    phrases = phrase_starts(keeper < ids[rows[:len(keeper)]], width)
    _, distinct = np.unique(windows[phrases], return_index=True)
    removed = covered_words(hashes, rows, ids, phrases[np.sort(distinct)], keeper, width)
    n_words = np.bincount(rows, minlength=len(ids))
    n_removed = np.bincount(rows[removed], minlength=len(ids))
    ends = np.cumsum(n_words)
    kept, rest = [], []
    for text, end, n, cut in zip(block["text"], ends.tolist(), n_words.tolist(), n_removed.tolist()):
        whole = (text.as_py() or "").encode()
        words, left = whole.split(), None
        if cut:
            gone = removed[end - n:end].tolist()
            words, left = [w for w, g in zip(words, gone) if not g], cut_out(whole, gone)
        kept.append(b" ".join(words))
        rest.append(left)
    return pa.table({CARRIED: block[CARRIED], "n_words": pa.array(n_words), "n_removed": pa.array(n_removed),
                     "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                     "cut_text": pa.array(rest, pa.binary()).cast(pa.string())})


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             width: int = WIDTH, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``kept_text`` (what is left, joined by single spaces) and ``cut_text``.

    ``cut_text`` is the text without the repeated passages and with its layout; it is null where nothing was cut.

    Words are runs of anything but ASCII white space. A null text has no words and an empty
    ``kept_text``. Documents of fewer than ``width`` words lose nothing. Rows with the same id count as
    one document, so they do not remove each other's words; null ids rank after all others. A table
    without rows gives one without rows.
    """
    order = F.coalesce(F.col(id_column), F.lit(2**63 - 2))
    working = with_blocks(carry(docs, id=order, text=F.col(text_column)), F.col("id"), F.col("text"), block_bytes)
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    owners = 1 + size // block_bytes

    def send(block: pa.Table) -> pa.Table:
        return sent_hashes(block, width, owners)

    def locate(block: pa.Table, seen: pa.Table) -> pa.Table:
        return without_passages(block, seen, width)

    sent = working.groupBy("block").applyInArrow(send, "owner int, block int, hashes binary")
    seen = sent.groupBy("owner").applyInArrow(seen_earlier, "block int, hashes binary")
    kept = working.groupBy("block").cogroup(seen.groupBy("block")).applyInArrow(
        locate, with_carried(working, "n_words long, n_removed long, kept_text string, cut_text string"))
    return restore(kept, docs.columns, n_words=F.col("n_words"), n_removed=F.col("n_removed"),
                   kept_text=F.col("kept_text"), cut_text=F.col("cut_text"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: its words, how many an earlier document already holds, and a digest of the rest."""
    docs = documents(spark, base_dir).select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
