import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.plans import labels, profiles
from logloom.sinks.commits import CommitLog

# Invented usage records: 16 fields, mdn at 0, duration at 12, app id at 15.
USAGE = [
    "u1|x|x|x|x|x|x|x|x|x|x|x|1|x|x|9",
    "u1|x|x|x|x|x|x|x|x|x|x|x|2|x|x|10",
    "u1|x|x|x|x|x|x|x|x|x|x|x|2|x|x|9",
    "u2|x|x|x|x|x|x|x|x|x|x|x|4|x|x|9",
    "u4|x|x|x|x|x|x|x|x|x|x|x|7|x|x|404",
    "u5|x|x|x|x|x|x|x|x|x|x|x|7|x|x||x",
]
# Invented weights; the second line for app 9 replaces the first.
WEIGHTS = [
    "9|x|0.5|0.5|0.2|0.2|0.2|0.2|0.2",
    "9|x|0.8|0.2|0.4|0.3|0.1|0.1|0.1",
    "10|x|0.1|0.9|0.0|0.1|0.2|0.3|0.4",
]
STORED = {"u2": [0.6, 0.4, 0.1, 0.2, 0.3, 0.2, 0.2], "u3": [0.3, 0.7, 0.2, 0.2, 0.2, 0.2, 0.2]}
EXPECTED_LINES = [
    "u1|0.308|0.692|0.117|0.158|0.175|0.242|0.308|",
    "u2|0.76|0.24|0.34|0.28|0.14|0.12|0.12|",
    "u3|0.3|0.7|0.2|0.2|0.2|0.2|0.2|",
    "u4|0.5|0.5|0.2|0.2|0.2|0.2|0.2|",
]
DAY = datetime.date(2026, 3, 2)
TS = datetime.datetime(2026, 1, 1)


def usage_df(spark, rows=USAGE, day=DAY):
    return spark.createDataFrame([(day, v) for v in rows], "log_date date, value string")


def weights_df(spark):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(WEIGHTS)],
                                 "line_no bigint, value string")


def cells_df(spark, stored=STORED, extra=()):
    rows = []
    for mdn, values in stored.items():
        rows.append((mdn, "f1", "mdn", TS, mdn))
        rows += [(mdn, "f1", q, TS, str(v)) for q, v in zip(profiles.QUALIFIERS[1:], values)]
    rows += list(extra)
    return spark.createDataFrame(
        rows, "row_key string, family string, qualifier string, cell_ts timestamp, value string")


def as_lines(df):
    return sorted(r["line"] for r in profiles.profile_text_lines(df).collect())


def test_usage_totals(spark):
    kept = profiles.kept_usage(profiles.usage_records(usage_df(spark)))
    got = sorted(tuple(r) for r in profiles.usage_totals(kept).collect())
    assert got == [("u1", "10", 2, 1), ("u1", "9", 3, 2), ("u2", "9", 4, 1), ("u4", "404", 7, 1)]


def test_weights_keep_latest_line(spark):
    w = {r["app_id"]: r for r in profiles.app_weights(weights_df(spark)).collect()}
    assert w[9]["male"] == 0.8 and w[9]["line_no"] == 2 and w[10]["age5"] == 0.4


def test_refresh_golden_profiles(spark):
    usage = profiles.kept_usage(profiles.usage_records(usage_df(spark)))
    priors = profiles.stored_profiles(cells_df(spark))
    refreshed = profiles.refresh_profiles(usage, profiles.app_weights(weights_df(spark)), priors)
    assert as_lines(refreshed) == EXPECTED_LINES


def test_fold_order_matters(spark):
    # Applying app 10 before 9 would give male 0.658 for u1; the fold uses '9' first.
    usage = profiles.kept_usage(profiles.usage_records(usage_df(spark)))
    refreshed = profiles.refresh_profiles(usage, profiles.app_weights(weights_df(spark)),
                                          profiles.stored_profiles(cells_df(spark)))
    assert refreshed.where("mdn = 'u1'").collect()[0]["male"] == 0.308


def test_stored_profiles_defaults_and_latest_cell(spark):
    later = datetime.datetime(2026, 2, 1)
    extra = [("u2", "f1", "male", later, "0.9"), ("u3", "f1", "age2", later, "NaN"),
             ("u3", "f2", "male", later, "0.1"), ("u9", "f1", "female", TS, "0.4")]
    got = {r["mdn"]: tuple(r)[1:] for r in
           profiles.stored_profiles(cells_df(spark, extra=extra)).collect()}
    assert got["u2"][:2] == (0.9, 0.4)
    assert got["u3"] == (0.3, 0.7, 0.2, 0.2, 0.2, 0.2, 0.2)
    assert got["u9"] == (0.5, 0.5, 0.2, 0.2, 0.2, 0.2, 0.2)


def test_export_line_validation(spark):
    missing = {"u2": STORED["u2"]}
    cells = cells_df(spark, missing).where(~((F.col("row_key") == "u2") & (F.col("qualifier") == "age5")))
    assert profiles.validate_profile_lines(profiles.profile_export_lines(cells)).count() == 0
    full = profiles.validate_profile_lines(profiles.profile_export_lines(cells_df(spark)))
    assert sorted(r["mdn"] for r in full.collect()) == ["u2", "u3"]


def test_store_upsert_and_rerun(spark, tmp_path):
    store = profiles.ProfileStore(spark, str(tmp_path / "store"))
    usage = profiles.kept_usage(profiles.usage_records(usage_df(spark)))
    weights = profiles.app_weights(weights_df(spark))
    seed = profiles.stored_profiles(cells_df(spark))
    first = profiles.run_refresh(store, usage, weights, "r1", seed)
    assert as_lines(first) == EXPECTED_LINES
    again = profiles.run_refresh(store, usage, weights, "r1", seed)
    assert as_lines(again) == EXPECTED_LINES
    assert store.runs() == ["r1"]
    # A second run starts from the stored, rounded result.
    second = profiles.run_refresh(store, usage.where("mdn = 'u2'"), weights, "r2", seed)
    rows = {r["mdn"]: r for r in second.collect()}
    assert set(rows) == {"u1", "u2", "u3", "u4"}
    assert rows["u1"]["male"] == 0.308 and rows["u2"]["male"] != 0.76


def test_daily_runs_chain_through_the_store(spark, tmp_path):
    day2 = DAY + datetime.timedelta(days=1)
    usage = profiles.kept_usage(profiles.usage_records(
        usage_df(spark).unionByName(usage_df(spark, USAGE[:2], day2))))
    weights = profiles.app_weights(weights_df(spark))
    seed = profiles.stored_profiles(cells_df(spark))
    store = profiles.ProfileStore(spark, str(tmp_path / "daily"))
    result = profiles.run_daily_refreshes(store, usage, weights, seed)
    assert store.runs() == [DAY.isoformat(), day2.isoformat()]
    day1 = {r["mdn"]: tuple(r)[1:] for r in store.read(DAY.isoformat()).collect()}
    by_hand = profiles.refresh_profiles(
        usage.where(F.col("log_date") == day2), weights,
        store.read(DAY.isoformat()))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, by_hand.collect()))
    assert {r["mdn"] for r in result.collect()} == set(day1)


def test_daily_store_takes_new_days(spark, tmp_path):
    days = [DAY + datetime.timedelta(days=i) for i in range(3)]
    usage = [profiles.kept_usage(profiles.usage_records(usage_df(spark, USAGE[i:], day)))
             for i, day in enumerate(days)]
    weights = profiles.app_weights(weights_df(spark))
    seed = profiles.stored_profiles(cells_df(spark))
    grown = profiles.ProfileStore(spark, str(tmp_path / "grown"))
    profiles.run_daily_refreshes(grown, usage[0].union(usage[1]), weights, seed)
    every = usage[0].union(usage[1]).union(usage[2])
    result = profiles.run_daily_refreshes(grown, every, weights, seed)
    at_once = profiles.ProfileStore(spark, str(tmp_path / "at_once"))
    expected = profiles.run_daily_refreshes(at_once, every, weights, seed)
    assert grown.runs() == [day.isoformat() for day in days]
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))


def test_last_commit_is_current(spark, tmp_path):
    store = profiles.ProfileStore(spark, str(tmp_path / "store"))
    table = spark.range(3).selectExpr("CAST(id AS STRING) AS mdn")
    store.write(table, "run-9")
    store.write(table.limit(2), "run-10")
    assert store.runs() == ["run-9", "run-10"] and store.current().count() == 2
    failing = table.selectExpr("raise_error(mdn) AS mdn")
    with pytest.raises(Exception):
        store.write(failing, "run-11")
    assert store.current().count() == 2


def test_label_cleaning(spark):
    rows = [("a", " m ", 3, "registration", TS), ("a", "F", 9, "survey", TS),
            ("b", "x", None, "survey", TS), ("b", "F", 2, "survey", TS - datetime.timedelta(days=1))]
    df = spark.createDataFrame(rows, "mdn string, gender string, age_band int, source string, "
                                     "updated_at timestamp")
    got = {r["mdn"]: (r["gender"], r["age_band"]) for r in labels.current_labels(df).collect()}
    assert got == {"a": ("F", None), "b": (None, None)}


def test_exported_cells_read_back_as_the_same_profiles(spark, tmp_path):
    store = profiles.ProfileStore(spark, str(tmp_path / "store"))
    usage = profiles.kept_usage(profiles.usage_records(usage_df(spark)))
    snapshot = profiles.run_refresh(store, usage, profiles.app_weights(weights_df(spark)), "r1",
                                    profiles.stored_profiles(cells_df(spark)))
    cells = profiles.export_run_cells(store, "r1", TS)
    assert cells.select("family").distinct().collect()[0][0] == "f1"
    assert cells.count() == 8 * snapshot.count()
    back = profiles.stored_profiles(cells)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, snapshot.collect()))


def test_days_without_usable_records_get_their_snapshot(spark, tmp_path):
    days = [DAY + datetime.timedelta(days=i) for i in range(5)]
    broken = ["too|short"]  # the first, a middle and the last day hold nothing else
    lines = reduce(DataFrame.unionByName, [usage_df(spark, USAGE if i in (1, 3) else broken, day)
                                           for i, day in enumerate(days)])
    usage = profiles.kept_usage(profiles.usage_records(lines))
    weights, seed = profiles.app_weights(weights_df(spark)), profiles.stored_profiles(cells_df(spark))
    at_once = profiles.ProfileStore(spark, str(tmp_path / "at_once"))
    profiles.run_daily_refreshes(at_once, usage, weights, seed, landed=lines)
    by_day = profiles.ProfileStore(spark, str(tmp_path / "by_day"))
    for day in days:
        seen = F.col("log_date") <= F.lit(day)
        profiles.run_daily_refreshes(by_day, usage.where(seen), weights, seed, landed=lines.where(seen))
    assert at_once.runs() == by_day.runs() == [day.isoformat() for day in days]
    tables = [sorted(map(tuple, at_once.read(run).collect())) for run in at_once.runs()]
    assert tables == [sorted(map(tuple, by_day.read(run).collect())) for run in by_day.runs()]
    assert tables[0] == sorted(map(tuple, profiles.round_profiles(seed).collect()))
    assert tables[1] == tables[2] != tables[3] == tables[4]
    runs = profiles.refresh_runs(by_day, usage, seed).orderBy("log_date").collect()
    assert [(r.call, r.subscribers, r.added, r.updated) for r in runs] == [
        (1, 2, 0, 0), (2, 4, 2, 1), (3, 4, 0, 0), (4, 4, 0, 3), (5, 4, 0, 0)]


def test_small_runs_write_few_buckets(spark, tmp_path):
    store = profiles.ProfileStore(spark, str(tmp_path / "store"))
    table = spark.range(500).selectExpr("CAST(id AS STRING) AS mdn", "0.5D AS male")
    store.write(table, "all")
    store.upsert(spark.createDataFrame([("7", 0.9), ("new", 0.1)], "mdn string, male double"), "two")
    assert len(list((tmp_path / "store" / "run_id=all").glob("store_bucket=*"))) == 16
    assert len(list((tmp_path / "store" / "run_id=two").glob("store_bucket=*"))) <= 2
    rows = {r.mdn: r.male for r in store.current().collect()}
    assert len(rows) == 501 and rows["7"] == 0.9 and rows["new"] == 0.1 and rows["8"] == 0.5
    assert store.read("all").where("male <> 0.5").count() == 0


def test_refresh_that_fails_part_way_changes_nothing(spark, tmp_path):
    usage = profiles.kept_usage(profiles.usage_records(usage_df(spark)))
    weights, seed = profiles.app_weights(weights_df(spark)), profiles.stored_profiles(cells_df(spark))
    store = profiles.ProfileStore(spark, str(tmp_path / "store"))
    before = sorted(map(tuple, profiles.run_refresh(store, usage, weights, "r1", seed).collect()))
    failing = usage.withColumn("duration", F.expr(
        "CASE WHEN mdn = 'u2' THEN CAST(raise_error('lost') AS BIGINT) ELSE duration END"))
    with pytest.raises(Exception, match="lost"):
        profiles.run_refresh(store, failing, weights, "r2", seed)
    assert store.runs() == ["r1"] and sorted(map(tuple, store.current().collect())) == before
    after = profiles.run_refresh(store, usage, weights, "r2", seed)
    assert store.runs() == ["r1", "r2"] and sorted(map(tuple, after.collect())) != before


def test_log_finds_its_last_entry_among_thousands(spark, tmp_path, monkeypatch):
    log = CommitLog(spark, str(tmp_path / "log"))
    monkeypatch.setattr(log, "_last_number", lambda: 999_998)
    monkeypatch.setattr(log, "_mark", lambda run_id, number: None)
    monkeypatch.setattr(log, "_read", lambda name: {"run_id": "before"})
    log.add("a")
    monkeypatch.undo()
    assert log._last_number() == 999_999 and log.last() == {"run_id": "a"}
    log.add("b", rows=3)  # also marks the entry before, whose job stopped too early
    assert log.last() == log.find("b") == {"run_id": "b", "rows": 3} and log.find("a") == {"run_id": "a"}
    assert log.find("c") is None
