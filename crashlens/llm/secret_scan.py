r"""Find passwords, keys and tokens in texts with a trigram index.

Most texts hold no secret, and most rules need fixed letters such as ``token``. So each rule's pattern is turned into
a Boolean query: sets of trigrams of which a matching text holds at least one set whole. An inverted index lists the
texts that hold each trigram, 64 to a number, and joining it with the queries leaves few candidates per rule. Only
these are searched with the pattern itself. Rules without such letters, like a run of hex digits, search every text.

Everything is a DataFrame expression; there is no Python in the plan.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from re import _parser as regex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import CARRIED, carry, documents, restore

MOST_TEXTS = 200
EVERYWHERE = frozenset([frozenset()])


class Rule(NamedTuple):
    """What a kind of secret looks like; matches whose ``group`` is shorter than ``least`` are no secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def _texts(op, value) -> set[str] | None:
    """All texts in lower case that a part of a pattern can match, or None if they are many."""
    kind = str(op)
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "AT":
        return {""}
    if kind == "IN" and all(str(o) == "LITERAL" for o, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _joined(value[3])
    if kind == "BRANCH":
        ways = [_joined(way) for way in value[1]]
        return None if None in ways else set().union(*ways)
    if kind == "MAX_REPEAT" and value[1] <= 4 and (once := _joined(value[2])) is not None:
        return {t for n in range(value[0], value[1] + 1) for t in reduce(lambda a, b: {x + y for x in a for y in b}, [once] * n, {""})}
    return None


def _joined(parts: Iterable) -> set[str] | None:
    out = {""}
    for op, value in parts:
        texts = _texts(op, value)
        if texts is None or len(out) * len(texts) > MOST_TEXTS:
            return None
        out = {a + b for a in out for b in texts}
    return out


def _both(a: frozenset, b: frozenset) -> frozenset:
    sets = {x | y for x in a for y in b}
    return frozenset(s for s in sets if not any(other < s for other in sets))


def _of_parts(parts: Iterable) -> frozenset:
    query, runs = EVERYWHERE, {""}

    def closed() -> frozenset:
        return _both(query, frozenset(frozenset(r[i:i + 3] for i in range(len(r) - 2)) for r in runs))

    for op, value in parts:
        texts = _texts(op, value)
        if texts is not None and len(runs) * len(texts) <= MOST_TEXTS:
            runs = {a + b for a in runs for b in texts}
            continue
        query, runs = closed(), {""}
        if str(op) == "SUBPATTERN":
            query = _both(query, _of_parts(value[3]))
        elif str(op) == "BRANCH":
            query = _both(query, frozenset().union(*[_of_parts(way) for way in value[1]]))
        elif str(op) == "MAX_REPEAT" and value[0]:
            query = _both(query, _of_parts(value[2]))
    return closed()


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Sets of lower-case trigrams; a text that matches holds all of at least one set.

    An empty set says that the pattern can match anywhere.
    """
    return _both(EVERYWHERE, _of_parts(regex.parse(pattern)))


def _number(id_column: str) -> Column:
    # Ids that share a number only make more candidates, so nulls may share that of 0.
    return F.coalesce(F.col(id_column).cast("long"), F.lit(0))


def trigram_index(docs: DataFrame, trigrams: Sequence[str] | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Which texts hold which trigrams, in lower case: ``trigram``, ``shard`` and ``docs``.

    A shard covers 64 neighbouring ids, and ``docs`` has a bit for each. ``trigrams`` bounds the index to those that
    some rules ask for, which takes a quarter of the time; an index of all trigrams serves later rules too.
    """
    if trigrams is None:
        held = F.array_distinct(F.regexp_extract_all("lower", F.lit("(?s)(?=(...))"), F.lit(1)))
    else:
        held = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    bit = F.expr("shiftleft(1L, cast(pmod(number, 64) as int))")
    rows = docs.select(_number(id_column).alias("number"), F.lower(F.coalesce(text_column, F.lit(""))).alias("lower"))
    return rows.select(F.explode(held).alias("trigram"), F.shiftright("number", 6).alias("shard"), bit.alias("bit")).groupBy(
        "trigram", "shard").agg(F.bit_or("bit").alias("docs"))


def candidates(index: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per shard and rule, the texts that the rule's trigrams allow: ``shard`` and a column of bits for each kind.

    The postings of each set of trigrams are intersected, and the sets of a rule united.
    """
    asked = [(rule.kind, n, trigram, len(wanted)) for rule in rules
             for n, wanted in enumerate(trigram_query(rule.pattern)) for trigram in wanted]
    sets = index.sparkSession.createDataFrame(asked, "kind string, n int, trigram string, size int")
    # As many rows as the rules have trigrams.
    found = index.join(F.broadcast(sets), "trigram").groupBy("shard", "kind", "n").agg(
        F.bit_and("docs").alias("docs"), F.count("*").alias("held"), F.first("size").alias("size"))
    return found.filter("held = size AND docs <> 0").groupBy("shard").agg(
        *[F.bit_or(F.when(F.col("kind") == rule.kind, F.col("docs"))).alias(rule.kind) for rule in rules])


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Where a rule matches, from the lengths of the matches and of what lies between them."""
    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.char_length(piece["before"])
        end = start + F.char_length(piece["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.char_length(piece["secret"]) >= rule.least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    matches, secrets = (F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)) for g in (0, rule.group))
    pieces = F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), F.lit(1), F.size(matches)).alias("before"),
                          matches.alias("match"), secrets.alias("secret"))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rule:int,end:int>>").alias("spans"))
    return F.aggregate(pieces, begin, step, lambda state: state["spans"])


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: kind, start and end (exclusive) in code points, by start, then in the order of the rules.

    Matches of one rule do not overlap, those of several may. A null or empty text has none; repeated rows and ids
    are searched each. ``index`` is a ``trigram_index`` of these rows; without one, a small one is made for the rules.
    The candidates are joined to the rows by shard: in memory while they are few, else the texts are shuffled once.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    wanted = set().union(*[s for query in queries.values() for s in query])
    if index is None:
        index = trigram_index(docs, sorted(wanted), id_column, text_column)
    number = _number(id_column)
    rows = carry(docs, but=(text_column,), text=F.col(text_column), shard=F.shiftright(number, 6), number=number)
    joined = rows.join(candidates(index, rules), "shard", "left")
    found, text = [], F.coalesce("text", F.lit(""))
    for order, rule in enumerate(rules):
        possible = text.rlike(rule.pattern)
        if frozenset() not in queries[rule.kind]:
            possible = F.expr(f"coalesce(getbit({rule.kind}, cast(pmod(number, 64) as int)), 0) = 1") & possible
        found.append(F.when(possible, _spans(text, rule, order)).otherwise(F.array()))
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(
        F.element_at(kinds, s["rule"] + 1).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return restore(joined.select(CARRIED, "text", spans.alias("spans")), docs.columns,
                   **{text_column: F.col("text"), "secrets": F.col("spans")})


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("secrets", lambda s: s["kind"].isin(kinds))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: how many of the common kinds, a digest of these, and all as ``kind:start:end``."""
    common = [rule.kind for rule in RULES[:3]]
    found = find_secrets(documents(spark, base_dir).select("doc_id", "text"))
    counts = [F.size(_of_kinds([kind])).cast("long").alias(f"n_{kind}") for kind in common]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kinds(common)), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
