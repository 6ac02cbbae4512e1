import hashlib
import random

import pytest

from crashlens.llm.conversation_trie import grouped_turns, shared_openings

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>"


def expected_nodes(conversations):
    """The same figures from a dictionary of all openings."""
    members = {}
    for conv, turns in conversations:
        turns = [(r or "", t or "") for r, t in turns or []]
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append((conv, len(turns)))
    out = []
    for node, who in members.items():
        below = [other for other in members if other[:len(node)] == node]
        saved = sum((len(members[b]) - 1) * len(b[-1][1].encode().split()) for b in below if b)
        ends = ",".join(str(c) for c in sorted(c for c, size in who if size == len(node)))
        parent = min(c for c, _ in members[node[:-1]]) if node else None
        out.append((min(who)[0], len(node), parent, len(who), sum(len(b) == len(node) + 1 for b in below),
                    sum(not any(o[:-1] == b and o for o in members) for b in below), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def conversations():
    """Made-up chats over few texts, so that openings coincide: copies, prefixes of others, empty ones, a long one."""
    draw = random.Random(4)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["yes", "no it is\x0bnot", "", " a  b c "]))
    rows = [(i, [turn() for _ in range(draw.randrange(6))]) for i in range(300)]
    rows += [(400 + i, [("user", "hello there")] * 3) for i in range(200)]
    return rows + [(700, None), (701, []), (702, [(None, None)]), (703, [("", "")]), (704, [turn() for _ in range(90)]),
                   (705, [("user", "word " * 40_000)]), (706, [("a", "b:c")]), (707, [("a:b", "c")])]


@pytest.mark.parametrize("rows_per_batch", [7, 10_000])
def test_nodes_match_a_dictionary_of_openings(spark, conversations, rows_per_batch):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", rows_per_batch > 7)
    try:
        frame = spark.createDataFrame([*conversations, (None, [("user", "left out")])], SCHEMA).repartition(5)
        found = sorted((tuple(r)[:8] for r in shared_openings(frame).collect()), key=str)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == expected_nodes(conversations)


def test_turns_are_ordered_and_repeated_rows_kept(spark):
    rows = [(1, 2, "b", "second", 0), (1, None, None, None, 0), (1, 2, "b", "second", 0), (1, 0, "a", "first", 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns int")
    found = grouped_turns(frame).first()
    assert [tuple(t) for t in found["turns"]] == [("", ""), ("a", "first"), ("b", "second"), ("b", "second")]


def test_no_conversations(spark):
    assert shared_openings(spark.createDataFrame([], SCHEMA)).count() == 0
