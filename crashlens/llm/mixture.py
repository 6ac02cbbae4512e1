"""Sample documents so that sources, languages and topics reach target shares of all tokens.

Iterative proportional fitting rakes the token totals of the cells (source, language, topic): it scales the
cells of each source until the sources have their shares, then those of each language and topic, and over
again. The factors are the chances with which documents are drawn; none exceeds one, so a scarce
group is kept whole and the others make up for it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.frames import carry, documents, restore

KEEP = 0.5
TEMPER = 0.7
DIMENSIONS = ("source", "lang", "topic")


def text_kind(text: Column) -> Column:
    """What kind of text it is; stands in for a topic where a table has none."""
    return (F.when(text.rlike(r"\|[^\n|]*\|"), "table").when(text.rlike(r"https?://"), "web")
            .when(F.char_length(text) < 1_000, "note").when(F.char_length(text) < 10_000, "article")
            .when(text.isNotNull(), "long read").otherwise("(none)"))


def tempered(shares: pd.Series, exponent: float = TEMPER) -> pd.Series:
    """Shares drawn together: small groups gain, large ones lose."""
    raised = shares ** exponent
    return raised / raised.sum()


def raked_chances(cells: pd.DataFrame, targets: dict[str, pd.Series], keep: float, rounds: int = 300) -> np.ndarray:
    """The chance of each cell (``tokens`` and a column per dimension) that brings the expected tokens to
    ``keep`` of all, in the target shares of each dimension. Groups without a target keep their share."""
    tokens = cells["tokens"].to_numpy(float)
    budget, chance = keep * tokens.sum(), np.full(len(cells), keep)
    wanted = {}
    for name in targets:
        codes, groups = pd.factorize(cells[name])
        own = np.bincount(codes, tokens) / max(tokens.sum(), 1)
        share = targets[name].reindex(groups).to_numpy(float)
        share = np.where(np.isnan(share), own, share)
        wanted[name] = codes, budget * share / max(share.sum(), 1e-300)
    for _ in range(rounds):
        before = chance
        for codes, goal in wanted.values():
            now = np.bincount(codes, tokens * chance, len(goal))
            chance = np.minimum(1.0, chance * (goal / np.maximum(now, 1e-9))[codes])
        if np.abs(chance - before).max(initial=0) < 1e-9:
            break
    return chance


def sampling_chances(docs: DataFrame, source: Column, lang: Column, topic: Column, text_column: str = "text",
                     id_column: str = "doc_id", targets: dict[str, dict[str, float]] | None = None,
                     keep: float = KEEP, seed: int = 42) -> DataFrame:
    """Add ``topic``, ``chance`` and ``sampled`` to every row.

    ``targets`` gives shares per dimension (``source``, ``lang``, ``topic``); a dimension without them gets its
    present shares, tempered. A token is taken as four characters. Null groups are one group, "(none)". Every group
    is raked, however small; the driver holds one number per combination of groups. Whether a row is drawn
    depends on its id, its text and the seed alone, so repeated rows share their fate.
    """
    working = carry(docs, source=F.coalesce(source.cast("string"), F.lit("(none)")),
                    lang=F.coalesce(lang.cast("string"), F.lit("(none)")),
                    topic=F.coalesce(topic.cast("string"), F.lit("(none)")),
                    tokens=F.ceil(F.coalesce(F.char_length(text_column), F.lit(0)) / 4),
                    draw=F.xxhash64(F.col(id_column), F.col(text_column), F.lit(seed)))
    # One row per combination of groups.
    cells = working.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")).toPandas()
    shares = {name: cells.groupby(name)["tokens"].sum() / max(cells["tokens"].sum(), 1) for name in DIMENSIONS}
    goals = {name: pd.Series((targets or {})[name], dtype=float) if name in (targets or {}) else tempered(shares[name])
             for name in DIMENSIONS}
    cells["chance"] = raked_chances(cells, goals, keep)
    table = docs.sparkSession.createDataFrame(cells[[*DIMENSIONS, "chance"]],
                                              "source string, lang string, topic string, chance double")
    drawn = working.join(table, list(DIMENSIONS))
    uniform = F.pmod("draw", F.lit(1 << 53)) / F.lit(float(1 << 53))
    return restore(drawn, docs.columns, topic=F.col("topic"), chance=F.col("chance"),
                   sampled=uniform < F.col("chance"))


def sampled_documents(docs: DataFrame, **options) -> DataFrame:
    """The drawn rows of a table like ``documents``, with their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source", "lang")
    return sampling_chances(rows, F.col("source"), F.col("lang"), text_kind(F.col("text")), **options).filter(
        "sampled").select("row.*")


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance of each document to enter the training mixture, and whether it does."""
    docs = documents(spark, base_dir).select("doc_id", "text", "source", "lang")
    return sampling_chances(docs, F.col("source"), F.col("lang"), text_kind(F.col("text"))).select(
        "doc_id", "source", "lang", "topic", "chance", "sampled")
