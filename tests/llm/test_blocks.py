"""Blocks of neighbouring documents."""

from pyspark.sql import functions as F

from crashlens.llm.blocks import with_blocks


def test_blocks_follow_bytes_where_long_texts_are_neighbours(spark):
    # Made-up sizes: 100 long texts side by side among short ones, a giant, an empty one and nulls.
    rows = [(i, "x" * (5_000 if 400 <= i < 500 else 10)) for i in range(2_000)]
    rows += [(2_000, "y" * 90_000), (2_001, ""), (2_002, None), (None, "z"), (3, "again")]
    docs = spark.createDataFrame(rows, "id long, text string").repartition(7)
    blocks = with_blocks(docs, F.col("id"), F.col("text"), 20_000).groupBy("block").agg(
        F.sum(F.length("text")).alias("bytes"), F.min("id").alias("low"), F.max("id").alias("high"),
        F.count("*").alias("n")).orderBy("block").collect()
    assert sum(b["n"] for b in blocks) == len(rows)
    assert all(b["bytes"] < 40_000 or b["high"] == 2_000 for b in blocks) and 25 <= len(blocks) <= 32
    assert all(a["high"] < b["low"] for a, b in zip(blocks, blocks[1:]))


def test_few_bytes_and_no_rows_make_one_block(spark):
    docs = spark.createDataFrame([(1, "a"), (None, None)], "id long, text string")
    for rows in (docs, docs.limit(0)):
        assert {r["block"] for r in with_blocks(rows, F.col("id"), F.col("text"), 100).collect()} <= {0}
