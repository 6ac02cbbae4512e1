"""Global ranks and running totals without a window over a whole group.

A window partitioned only by a few classes (or not at all) would send every row of a class to one
task. Instead, rows are cut into buckets of the sort key, each bucket is totalled, the totals are
turned into per-bucket offsets (a table of at most groups x buckets rows), and the ranking window
runs within a bucket only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 16


def running_totals(df: DataFrame, groups: Sequence[str], bucket: Column, order: Sequence[Column],
                   values: Sequence[str], suffix: str = "_cum") -> DataFrame:
    """Add inclusive running sums of ``values`` within ``groups`` in the given row order.

    ``bucket`` must be monotone in the order (earlier rows never get a larger bucket) and
    ``order`` must be a total order within each group, so the sums do not depend on partitioning.
    """
    groups = list(groups)
    with_bucket = df.withColumn("_bucket", bucket)
    totals = with_bucket.groupBy(*groups, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*groups, "_bucket", *[
        F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values])
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    joined = with_bucket.join(offsets, [*groups, "_bucket"])
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.sum(v).over(within)).alias(f"{v}{suffix}") for v in values])


def rank_within(df: DataFrame, groups: Sequence[str], key: str, tiebreak: Sequence[str],
                bits: int = BUCKET_BITS, name: str = "rank") -> DataFrame:
    """0-based rank of each row within ``groups`` ordered by (``key``, ``tiebreak``).

    ``key`` is a uniformly distributed long (a seeded hash), so its top ``bits`` bits cut each group
    into equal buckets; the window then only sees one bucket at a time.
    """
    ones = df.withColumn("_one", F.lit(1))
    bucket = F.shiftright(F.col(key), 64 - bits) if bits > 0 else F.lit(0)
    ranked = running_totals(ones, groups, bucket, [F.col(key), *[F.col(c) for c in tiebreak]], ["_one"])
    return ranked.withColumn(name, F.col("_one_cum") - 1).drop("_one", "_one_cum")


def with_quantile_bucket(df: DataFrame, column: str, name: str, buckets: int = 1024) -> DataFrame:
    """Number rows by equal shares of the column's values, ascending, so that piled-up values spread over many buckets.

    Equal values share a bucket. Only the boundaries reach the driver.
    """
    shares = [i / buckets for i in range(1, buckets)]
    cuts = df.agg(F.percentile_approx(column, shares, F.lit(10 * buckets))).first()[0] or []
    splits = [-math.inf, *sorted({c for c in cuts if math.isfinite(c)}), math.inf]
    if len(splits) < 3:
        return df.withColumn(name, F.lit(0.0))
    return Bucketizer(splits=splits, inputCol=column, outputCol=name, handleInvalid="keep").transform(df)
