"""Ranking operators: bounded top-n per group and whole rankings.

Top-n uses ``row_number`` under a ``rank <= n`` filter, which Spark plans as
a ``WindowGroupLimit``: each task keeps only its best ``n`` rows per group
before the shuffle, so a group holding a third of the data costs no more
than any other.

Whole rankings cannot be trimmed, and a window partitioned by the group would
put an entire hot group into one task.  ``positions_within_groups`` instead
range-sorts globally (the sampler splits a hot group over many tasks), counts
rows per (task, group) and turns those counts into running offsets.  Each
task holds one contiguous key range, so the offset table has at most one row
per group plus one per task; adaptive execution broadcasts it when its
measured size allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.session import checkpoint_root


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str | Column],
                    n: int, rank_col: str = "rk") -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order``, numbered 1..n.

    ``order`` must be a total order within a group (end it with a unique
    column) so that ties never produce more than ``n`` rows.
    """
    if n < 1:
        raise ValueError("n must be a positive integer")
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def positions_within_groups(df: DataFrame, group: Sequence[str],
                            order: Sequence[str | Column],
                            position_col: str = "position") -> DataFrame:
    """Number the rows of each group 1, 2, ... under ``order``, without gaps.

    ``order`` must be a total order within a group.  Works for groups of any
    size: no group is gathered into a single task.
    """
    order_cols = _cols(order)
    group_cols = _cols(group)
    # Both readers below need the same range boundaries, which a second sort
    # would draw anew; so the numbered rows are written once.
    checkpoint_root(df.sparkSession)
    ordered = (df.repartitionByRange(*group_cols, *order_cols)
               .sortWithinPartitions(*group_cols, *order_cols)
               .withColumn("_task", F.spark_partition_id())
               .withColumn("_seq", F.monotonically_increasing_id()).checkpoint())
    # One row per (group, task): how many of the group's rows the task holds
    # and where they start.  Earlier tasks hold earlier rows of the group.
    chunks = ordered.groupBy(*group, "_task").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_task").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = chunks.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))
    ).select(*group, "_task", "_first", "_offset")
    return (ordered.join(offsets, [*group, "_task"])
            .withColumn(position_col,
                        (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int"))
            .drop("_task", "_seq", "_first", "_offset"))
