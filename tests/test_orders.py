import datetime

from pyspark.sql import functions as F

from logloom.operators.range_lookup import BucketedRanges
from logloom.plans import orders
from logloom.sources.ip_ranges import parse_ip_ranges

RANGES = ["x|x|16777472|16778239|x|x|North", "x|x|16842496|16843007|x|x|South"]
# Invented order messages: four accepted, three shape rejects, two number rejects.
ORDERS = [
    "u1 1.0.1.5 books atlas 12.5 2",
    "u2 1.1.0.1 books novel 8 1 ",
    "u3 9.9.9.9 food rice 4 0.5",
    "u4 1.0.1.5 food rice 4 -1",
    "u5 1.0.1.5 food rice 4",
    "u6 256.1.1.1 food rice 4 1",
    "u7 1.0.1.5  food rice 4 1",
    "u8 1.0.1.5 food rice abc 1",
    "u9 1.0.1.5 food rice NaN 1",
]
T0 = datetime.datetime(2026, 3, 2, 10, 0, 0)


def messages(spark, values=ORDERS, repeat_first=True):
    rows = [("orders_web", 0, i, T0 + datetime.timedelta(seconds=7 * i), v)
            for i, v in enumerate(values)]
    if repeat_first:
        rows.append(rows[0])
    return spark.createDataFrame(
        rows, "topic string, partition int, offset bigint, ts timestamp, value string")


def test_validation_reasons(spark):
    got = {r["offset"]: r["reject_reason"] for r in orders.validate_orders(messages(spark)).collect()}
    assert [got[i] for i in range(9)] == [None] * 4 + ["shape"] * 3 + ["number"] * 2


def test_totals_and_breakdowns(spark, lines):
    clean = orders.clean_orders(messages(spark))
    assert sorted(r["total"] for r in clean.collect()) == [-4.0, 2.0, 8.0, 25.0]
    assert orders.revenue_total(clean).collect()[0]["revenue"] == 31.0
    assert sorted(tuple(r) for r in orders.revenue_by(clean, "category").collect()) == [
        ("books", 33.0), ("food", -2.0)]
    ranges = BucketedRanges(parse_ip_ranges(lines(RANGES)))
    located = orders.with_province(clean, ranges)
    assert sorted(tuple(r) for r in orders.revenue_by(located, "province").collect()) == [
        ("North", 21.0), ("South", 8.0), ("未知", 2.0)]
    counters = {(r["metric"], r["key"]): r["value"]
                for r in orders.running_counters(located).collect()}
    assert counters[("total", "")] == 31.0
    assert sum(v for (m, _), v in counters.items() if m == "category") == 31.0
    assert sum(v for (m, _), v in counters.items() if m == "province") == 31.0


def test_no_revenue_row_without_orders(spark):
    clean = orders.clean_orders(messages(spark, ORDERS[4:], repeat_first=False))
    assert orders.revenue_total(clean).count() == 0


def test_accepted_plus_rejected_is_all_messages(spark):
    validated = orders.validate_orders(messages(spark))
    assert validated.count() == len(ORDERS)


def test_counter_snapshots_accumulate(spark, lines):
    ranges = BucketedRanges(parse_ip_ranges(lines(RANGES)))
    located = orders.with_province(orders.clean_orders(messages(spark)), ranges)
    snaps = orders.counter_snapshots(located, 10).where("metric = 'total'").orderBy("batch_start")
    values = [r["value"] for r in snaps.collect()]
    assert values == [33.0, 35.0, 31.0]


def test_archive_replay_leaves_it_unchanged(spark, tmp_path):
    clean = orders.clean_orders(messages(spark))
    path = str(tmp_path / "archive")
    orders.archive_orders(clean, path)
    first = sorted(tuple(r) for r in orders.read_archive(spark, path).collect())
    orders.archive_orders(clean, path)
    again = sorted(tuple(r) for r in orders.read_archive(spark, path).collect())
    assert first == again and len(first) == 4
    assert {(r[10], r[11], r[12], r[13]) for r in first} == {(2026, 3, 2, 10)}


def test_quantiles_are_actual_totals(spark):
    rows = [(f"u{i} 1.0.1.5 c p {i} 1",) for i in range(1, 201)]
    df = spark.createDataFrame(
        [("t", 0, i, T0, v[0]) for i, v in enumerate(rows)],
        "topic string, partition int, offset bigint, ts timestamp, value string")
    q = orders.total_quantiles(orders.clean_orders(df)).collect()[0]
    assert abs(q["q50"] - 100) <= 2 and abs(q["q90"] - 180) <= 2 and abs(q["q99"] - 198) <= 2


def test_top_buyers_limit(spark, lines):
    ranges = BucketedRanges(parse_ip_ranges(lines(RANGES)))
    located = orders.with_province(orders.clean_orders(messages(spark)), ranges)
    top = orders.top_buyers(located, 1).where(F.col("province") == "North").collect()
    assert [(r["rank"], r["user"]) for r in top] == [(1, "u1")]


def test_accumulate_counters_is_idempotent_per_batch(spark, tmp_path):
    from logloom.sinks.store import SnapshotStore, accumulate_counters
    store = SnapshotStore(spark, str(tmp_path / "counters"), ["metric", "key"])
    schema = "metric string, key string, value double"
    first = spark.createDataFrame([("total", "", 2.5), ("category", "a", 2.5)], schema)
    second = spark.createDataFrame([("total", "", 1.0), ("category", "b", 1.0)], schema)
    accumulate_counters(store, first, 0)
    accumulate_counters(store, second, 1)
    replay = accumulate_counters(store, second, 1)
    assert sorted(map(tuple, replay.collect())) == [
        ("category", "a", 2.5), ("category", "b", 1.0), ("total", "", 3.5)]


def test_hours_do_not_depend_on_session_time_zone(spark, tmp_path):
    def results():
        clean = orders.clean_orders(messages(spark))
        hourly = clean.groupBy(orders.batch_start("ts", 3600).alias("h")).count()
        parts = orders.with_arrival_hour(clean).select("year", "month", "day", "hour")
        return sorted(map(tuple, hourly.collect())), sorted(map(tuple, parts.collect()))

    utc = results()
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert results() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert utc[1][0] == (2026, 3, 2, 10)
