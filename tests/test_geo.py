import pytest

from logloom.functions.time import parse_utc_compact
from logloom.operators.range_lookup import BucketedRanges
from logloom.sources.ip_ranges import (
    RangeTableError, bucket_ranges, check_ip_ranges, parse_ip_ranges, range_violations,
)

# Invented ranges: 1.0.1.0-1.0.3.255 and 1.0.255.0-1.1.0.255 (crosses a 65,536 block).
RANGES = ["x|x|16777472|16778239|x|x|North", "x|x|16842496|16843007|x|x|South"]
HITS = ["x|1.0.1.0", "x|1.0.3.255", "x|1.0.4.0", "x|1.0.255.0", "x|1.1.0.255",
        "x|1.1.1.0", "x|0.0.0.1"]


def test_overlapping_ranges_fail(lines):
    bad = RANGES + ["x|x|16778000|16778100|x|x|East"]
    with pytest.raises(RangeTableError, match="overlaps"):
        check_ip_ranges(parse_ip_ranges(lines(bad)))


def test_inverted_range_fails(lines):
    with pytest.raises(RangeTableError, match="inverted"):
        check_ip_ranges(parse_ip_ranges(lines(["x|x|20|10|x|x|P"])))


def test_repeated_range_lines_count_once(lines):
    ranges = parse_ip_ranges(lines(RANGES + RANGES + ["short|line", "x|x|a|b|x|x|P"]))
    check_ip_ranges(ranges)
    assert ranges.count() == 2


def test_range_with_empty_province_at_the_line_end(lines):
    line = "1.0.0.0|1.0.0.9|16777216|16777225|||"
    assert [tuple(r) for r in parse_ip_ranges(lines([line])).collect()] == [(16777216, 16777225, "")]


def test_second_sixty_is_no_time(lines):
    times = lines(["20260302000060", "20260302000059"]).select(parse_utc_compact("value").isNull())
    assert [r[0] for r in times.collect()] == [True, False]


def test_ranges_of_any_width_have_few_rows_and_are_found(spark):
    """Wide and narrow ranges side by side, looked up at their edges and inside."""
    edges = [0, 5, 70_000, 3 * 2**20 + 7, 2**24 - 1, 2**24 + 2**23, 2**28 + 12_345, 2**31 + 1, 2**32]
    ranges = spark.createDataFrame([(a, b - 1, f"p{a}") for a, b in zip(edges, edges[1:]) if a != 2**24 - 1],
                                   "start_ip bigint, end_ip bigint, province string")
    check_ip_ranges(ranges)
    rows = bucket_ranges(ranges).groupBy("start_ip").count().collect()
    assert len(rows) == 7 and max(row["count"] for row in rows) < 130
    every = bucket_ranges(spark.createDataFrame([(1, 2**32 - 2, "all")], ranges.schema))
    assert every.count() < 130 and every.distinct().count() == every.count()
    places = sorted({x + d for x in edges for d in (-1, 0, 1, 99_999, 2**22 + 3) if 0 <= x + d < 2**32})
    expected = {x: next((f"p{a}" for a, b in zip(edges, edges[1:]) if a <= x < b and a != 2**24 - 1), "none")
                for x in places}
    for limit in (0, 1_000_000):
        table = BucketedRanges(ranges, broadcast_rows=limit)
        assert len(table.levels) > 1
        found = table.lookup(spark.createDataFrame([(x,) for x in places], "ip bigint"), "ip", "none")
        assert found.columns == ["ip", "province"]
        assert sorted(map(tuple, found.collect())) == sorted(expected.items())


@pytest.mark.parametrize("other", [(2**30, 2**30), (5, 2**31), (2**31 + 3, 2**32 - 1), (7, 2**31 + 2)])
def test_overlap_with_a_wide_range_is_found(spark, other):
    ranges = spark.createDataFrame([(7, 2**31 + 5, "wide"), (*other, "other")],
                                   "start_ip bigint, end_ip bigint, province string")
    assert range_violations(ranges).count() == 1
