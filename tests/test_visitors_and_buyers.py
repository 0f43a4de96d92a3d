import datetime
import os

from pyspark.sql import functions as F

from logloom.operators.profile_fold import PROFILE_VALUES
from logloom.plans import baskets, labels, profiles, sessions
from tests.helpers import collect


def at(minutes, micros=0):
    return datetime.datetime(2026, 3, 2, 8, 45) + datetime.timedelta(minutes=minutes, microseconds=micros)


def test_sessions_end_after_more_than_thirty_minutes(spark):
    hits = [at(0), at(0), at(30), at(60), at(90, 1), at(300), at(330, 1)]
    rows = [("1.1.1.1", "a", f"h{i % 2}", time) for i, time in enumerate(hits)] + [("1.1.1.1", "b", "h", at(31))]
    found = sessions.visitor_sessions(spark.createDataFrame(
        rows, "ip string, user_agent string, host string, at timestamp"))
    assert [tuple(row)[1:] for row in found.orderBy("user_agent", "start_time").collect()] == [
        ("a", at(0), at(60), 4, 2), ("a", at(90, 1), at(90, 1), 1, 1), ("a", at(300), at(300), 1, 1),
        ("a", at(330, 1), at(330, 1), 1, 1), ("b", at(31), at(31), 1, 1)]


def test_active_buyers_are_split_without_changing_results(spark):
    bought = spark.range(400).select((F.col("id") % 7).cast("string").alias("user"),
                                     (F.col("id") * 13 % 60).cast("string").alias("product")).distinct()
    whole = baskets.bought_together(bought)
    assert collect(whole) == collect(baskets.bought_together(bought, per_task=3)) and whole.count() == 300


def test_drift_by_source_equals_counting_by_hand(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    before = {r.mdn: tuple(r)[1:] for r in profiles.stored_profiles_job(spark, tables).collect()}
    after = {r.mdn: tuple(r)[1:] for r in profiles.profile_refresh_job(spark, tables).collect()}
    expected = {}
    for label in labels.current_labels_job(spark, tables).collect():
        if label.mdn not in after:
            continue
        known = expected.setdefault(label.source, {"all": [], "change": [], "gender": [], "age": []})
        old, new = before.get(label.mdn, (0.5, 0.5, *[0.2] * 5)), after[label.mdn]
        known["all"].append(label.mdn)
        if min(old + new) < 0 or max(old + new) > 1:
            continue
        known["change"].append(max(abs(b - a) for a, b in zip(old, new)))
        if label.gender:
            known["gender"].append([p[PROFILE_VALUES.index("male" if label.gender == "M" else "female")]
                                    for p in (old, new)])
        if label.age_band:
            known["age"].append([p[1 + label.age_band] for p in (old, new)])
    found = {row.source: row for row in labels.refresh_by_source_job(spark, tables).collect()}
    assert set(found) == set(expected) and len(found) == 2
    for source, known in expected.items():
        row = found[source]
        assert row.subscribers == len(known["all"])
        for name, values in (("mean_change", known["change"]),
                             ("gender_before", [a for a, _ in known["gender"]]),
                             ("gender_after", [b for _, b in known["gender"]]),
                             ("age_before", [a for a, _ in known["age"]]),
                             ("age_after", [b for _, b in known["age"]])):
            assert abs(row[name] - sum(values) / len(values)) < 1e-9
