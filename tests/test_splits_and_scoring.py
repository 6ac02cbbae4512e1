import numpy as np
from pyspark.sql import functions as F
from crashlens.operators.ranking import rank_within


def _rows(spark, n, classes=3, dup=0):
    data = [(i, i % classes if i % 7 else 0) for i in range(n)] + [(0, 0)] * dup
    df = spark.createDataFrame(data, "rid long, label int")
    return df.withColumn("row_key", F.struct(F.lit("f"), F.monotonically_increasing_id().alias("pos")))


def test_bucketed_rank_matches_a_plain_sort(spark):
    df = spark.range(5000).select(F.col("id"), (F.col("id") % 3).alias("g"),
                                  F.xxhash64(F.lit(7), F.col("id")).alias("k"))
    ranked = rank_within(df, ["g"], "k", ["id"], bits=4).toPandas()
    for _, part in ranked.groupby("g"):
        order = part.sort_values(["k", "id"])["rank"].tolist()
        assert order == list(range(len(part)))


def test_splits_do_not_depend_on_how_the_table_is_stored(spark, data_root, tmp_path):
    from crashlens.plans import classification

    given = spark.read.parquet(f"{data_root}/sf0.001/accident_reports.parquet")
    splits_of, folds_of = [], []
    for files in (1, 3):
        base = str(tmp_path / str(files))
        given.repartition(files, "ROAD").write.parquet(f"{base}/accident_reports.parquet")
        splits_of.append(sorted(map(tuple, classification.holdout_split(spark, base).collect())))
        folds_of.append(sorted(map(tuple, classification.stratified_folds(spark, base).collect())))
    assert splits_of[0] == splits_of[1] and folds_of[0] == folds_of[1]
