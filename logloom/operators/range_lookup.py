"""Left range lookup of address numbers in a table of disjoint ranges.

Spark plans a bare ``BETWEEN`` join as a nested loop.  Instead both sides get
a bucket key (the address shifted right by ``shift`` bits); ranges are copied
into the buckets they touch, and the join is an equality on the bucket with
the bounds as a residual condition.  Very wide ranges have larger buckets, which
add one such join per size.  Ranges are disjoint, so each address
matches at most once and the lookup keeps exactly one row per input row.

The bucketed dimension is broadcast when its measured row count is within
``broadcast_rows``; otherwise the join shuffles on the bucket and adaptive
execution splits skewed buckets (a gateway address can carry a large share
of all hits).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.sources.ip_ranges import LEVEL_BITS, bucket_ranges

UNKNOWN_PROVINCE = "未知"  # the label for addresses in no range ("unknown")

#: Largest bucketed range table that is broadcast (rows of three longs and a
#: short string, so a few tens of megabytes at most).
DEFAULT_BROADCAST_ROWS = 1_000_000


class BucketedRanges:
    """A range table prepared for lookups, with its size measured once."""

    def __init__(self, ranges: DataFrame, shift: int = 16,
                 broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
                 value_cols: tuple[str, ...] = ("province",)):
        self.shift = shift
        self.value_cols = value_cols
        self.table = bucket_ranges(
            ranges.select("start_ip", "end_ip", *value_cols), shift
        ).withColumnRenamed("bucket", "_bucket")
        sizes = {row["level"]: row["count"] for row in self.table.groupBy("level").count().collect()}
        self.levels = sorted(sizes) or [0]
        self.rows = sum(sizes.values())
        self.broadcast = self.rows <= broadcast_rows

    def lookup(self, df: DataFrame, ip_col: str, default: str | None = UNKNOWN_PROVINCE,
               matched_col: str | None = None) -> DataFrame:
        """Add the value columns of the range containing ``ip_col``.

        Rows whose address is in no range get ``default`` (or null).  When
        ``matched_col`` is given it holds whether a range was found.
        """
        joined, starts = df, []
        values: dict[str, list[Column]] = {c: [] for c in self.value_cols}
        for level in self.levels:
            dim = self.table.where(F.col("level") == level).select(
                F.col("_bucket").alias(f"_bucket{level}"), F.col("start_ip").alias(f"_start{level}"),
                F.col("end_ip").alias(f"_end{level}"),
                *[F.col(c).alias(f"_{c}{level}") for c in self.value_cols])
            address = F.shiftright(F.col(ip_col), self.shift + LEVEL_BITS * level)
            cond: Column = ((address == F.col(f"_bucket{level}"))
                            & F.col(ip_col).between(F.col(f"_start{level}"), F.col(f"_end{level}")))
            joined = joined.join(F.broadcast(dim) if self.broadcast else dim, cond, "left")
            starts.append(F.col(f"_start{level}"))
            for c in self.value_cols:
                values[c].append(F.col(f"_{c}{level}"))
        found = F.coalesce(*starts).isNotNull()
        out = joined
        if matched_col:
            out = out.withColumn(matched_col, found)
        for c in self.value_cols:
            value = F.coalesce(*values[c])
            out = out.withColumn(c, value if default is None else
                                 F.when(found, value).otherwise(F.lit(default)))
        return out.drop(*[f"_{name}{level}" for level in self.levels
                          for name in ("bucket", "start", "end", *self.value_cols)])
