"""The IPv4 range dimension.

Each line is pipe-delimited; field 2 and field 3 are the first and last
address numbers of a closed range and field 6 is its province, kept exactly
as written.  Lines without integer fields 2 and 3 are skipped and identical
lines count once.  Ranges must not overlap and must not be inverted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.numbers import SIGNED_DIGITS_TEXT, bounded_integer
from logloom.functions.text import piece
from logloom.sources.lines import read_lines

#: Address numbers below 2**ADDRESS_BITS have levels of their own up to the whole space.
ADDRESS_BITS = 32
#: Blocks of one level hold 2**LEVEL_BITS blocks of the level below.
LEVEL_BITS = 4
#: Ranges that touch up to this many of the smallest blocks are not cut into larger ones.
NARROW = 120


class RangeTableError(ValueError):
    """The range table has an inverted range or two ranges sharing an address."""


def parse_ip_ranges(lines: DataFrame, places: bool = False) -> DataFrame:
    """(start_ip, end_ip, province) per distinct well-formed range line.

    With ``places``, ``longitude`` and ``latitude`` follow as written, empty where absent.
    """
    fields = F.col("_f")
    # Fields may be empty up to the line's end, so all of them are kept.
    split = lines.select(F.inline(F.array(F.struct(F.split("value", r"\|").alias("_f")))))
    parsed = split.select(
        bounded_integer(piece(fields, 2), SIGNED_DIGITS_TEXT).alias("start_ip"),
        bounded_integer(piece(fields, 3), SIGNED_DIGITS_TEXT).alias("end_ip"),
        piece(fields, 6).alias("province"),
        *[F.coalesce(piece(fields, i), F.lit("")).alias(name)
          for i, name in ((13, "longitude"), (14, "latitude")) if places],
        F.size(fields).alias("_n"),
    )
    return (parsed.where(F.col("start_ip").isNotNull() & F.col("end_ip").isNotNull()
                         & (F.col("_n") >= 7))
            .drop("_n").distinct())


def bucket_ranges(ranges: DataFrame, shift: int = 16) -> DataFrame:
    """Copy each range into the blocks of addresses that it touches.

    Blocks of level 0 hold ``2**shift`` addresses, those of each further level
    ``2**LEVEL_BITS`` times as many.  A range that touches more than ``NARROW``
    blocks of level 0 is cut into the largest blocks inside it, with smaller ones
    at both ends.  Any IPv4 range thus has under 130 rows, and a lookup joins on
    the block of the address at each ``level``, an equality, with the bounds test
    as a residual condition.
    """
    def sequence(first: Column, last: Column) -> Column:
        return F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))

    def at_level(level: int, buckets: Column) -> Column:
        return F.transform(buckets, lambda bucket: F.struct(F.lit(level).alias("level"),
                                                            bucket.alias("bucket")))

    def inside(level: int) -> tuple[Column, Column]:
        """First and last block of ``level`` that lie in the range as a whole."""
        bits = shift + LEVEL_BITS * level
        return (F.shiftright(F.col("start_ip") + (2**bits - 1), bits),
                F.shiftright(F.col("end_ip") + 1, bits) - 1)

    first, last = F.shiftright("start_ip", shift), F.shiftright("end_ip", shift)
    narrow = last - first < NARROW
    blocks = []
    for level in range(1 + max(0, -(-(ADDRESS_BITS - shift) // LEVEL_BITS))):
        larger, largest = inside(level + 1)
        outside = F.concat(sequence(first, larger * 2**LEVEL_BITS - 1),
                           sequence((largest + 1) * 2**LEVEL_BITS, last))
        cut = F.when((larger <= largest) & ~narrow, outside)
        whole = sequence(first, last) if level == 0 else F.when(~narrow, sequence(first, last))
        blocks.append(at_level(level, F.coalesce(cut, whole, F.array().cast("array<bigint>"))))
        first, last = larger, largest
    return ranges.select("*", F.inline(F.concat(*blocks)))


def range_violations(ranges: DataFrame, shift: int = 16) -> DataFrame:
    """Inverted ranges and pairs of ranges that share an address.

    Of two ranges that overlap, one starts inside the other.  Looking up every
    start in the other ranges' blocks finds all such pairs by equality joins.
    """
    columns = ranges.columns
    inverted = ranges.where(F.col("start_ip") > F.col("end_ip")).select(
        F.lit("inverted").alias("problem"), *columns,
        F.lit(None).cast("bigint").alias("other_start"),
        F.lit(None).cast("bigint").alias("other_end"))
    proper = ranges.where(F.col("start_ip") <= F.col("end_ip")).select(*columns)
    others = bucket_ranges(proper, shift).select(
        F.struct(*columns).alias("other"), "level", "bucket")
    starts = proper.select(F.struct(*columns).alias("own"), F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"),
                 F.shiftright("start_ip", shift + LEVEL_BITS * level).alias("bucket"))
        for level in range(1 + max(0, -(-(ADDRESS_BITS - shift) // LEVEL_BITS)))])))
    overlaps = (starts.join(others, ["level", "bucket"])
                .where("own.start_ip BETWEEN other.start_ip AND other.end_ip AND own <> other")
                .where("own.start_ip > other.start_ip OR own > other")
                .select(F.lit("overlap").alias("problem"), "own.*",
                        F.col("other.start_ip").alias("other_start"),
                        F.col("other.end_ip").alias("other_end")))
    return inverted.unionByName(overlaps)


def check_ip_ranges(ranges: DataFrame, shift: int = 16) -> None:
    """Raise ``RangeTableError`` naming an offending range, if there is one."""
    bad = range_violations(ranges, shift).limit(1).collect()
    if bad:
        row = bad[0]
        if row["problem"] == "inverted":
            raise RangeTableError(
                f"inverted range {row['start_ip']}..{row['end_ip']} ({row['province']!r})")
        raise RangeTableError(
            f"range {row['start_ip']}..{row['end_ip']} ({row['province']!r}) overlaps "
            f"range {row['other_start']}..{row['other_end']}")


def load_ip_ranges(spark: SparkSession, path: str, check: bool = True,
                   shift: int = 16, places: bool = False) -> DataFrame:
    """Read, parse and (by default) check the range table."""
    ranges = parse_ip_ranges(read_lines(spark, path), places)
    if check:
        check_ip_ranges(ranges, shift)
    return ranges
