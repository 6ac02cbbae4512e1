"""From raw documents to a training corpus, in stages that each write a table.

Every stage takes all that the one before kept and returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.benchmark_overlap import mark_benchmark_overlap
from crashlens.llm.frames import documents, written
from crashlens.llm.mixture import sampled_documents
from crashlens.llm.quality import only_prose
from crashlens.llm.repeated_passages import remove_repeated_passages
from crashlens.llm.similar_fingerprints import without_near_duplicates


def keep_prose(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that the quality scorer takes for junk."""
    return only_prose(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; a document of which nothing is left goes.

    Line breaks and indentation outside the passages stay as they are.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    cut = remove_repeated_passages(rows).filter("n_removed = 0 OR n_removed < n_words")
    size = F.when(F.col("n_removed") == 0, F.col("row.n_chars")).otherwise(F.char_length("cut_text"))
    own = {"text": F.coalesce("cut_text", "row.text"), "n_chars": size}
    return cut.select(*[own.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents that hold more than a trace of a benchmark item."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    return mark_benchmark_overlap(rows, benchmark).filter(~F.col("contaminated")).select("row.*")


def mix_to_targets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    return sampled_documents(docs)


STAGES = [
    ("quality", keep_prose),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", leave_out_benchmarks),
    ("mixture", mix_to_targets),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder; returns the training corpus."""
    docs = documents(spark, base_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
