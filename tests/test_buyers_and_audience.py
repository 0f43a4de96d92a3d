import datetime
import os

import pytest
from pyspark.sql import functions as F

from logloom.plans import audience, buyers, churn, prices, profiles
from logloom.sources.ip_ranges import RangeTableError, check_ip_ranges, parse_ip_ranges
from tests.helpers import collect

DAY = datetime.date(2026, 3, 2)


def at(hours):
    return datetime.datetime(2026, 3, 2) + datetime.timedelta(hours=hours)


@pytest.mark.parametrize("n", [1, 4, 5, 7, 23])
def test_buyer_scores_equal_counting_lower_buyers(spark, n):
    revenue = [float(i * 7 % 5) for i in range(n)]
    orders = spark.createDataFrame([(f"u{i}", at(i), x) for i, x in enumerate(revenue)],
                                   "user string, ts timestamp, total double")
    found = {row.user: row for row in buyers.buyer_segments(orders).collect()}
    for i, x in enumerate(revenue):
        assert found[f"u{i}"].monetary == 1 + 5 * sum(other < x for other in revenue) // n
        assert (found[f"u{i}"].recency, found[f"u{i}"].frequency) == (1 + 5 * i // n, 1)


def test_travel_is_compared_across_hours_and_ties(spark):
    # Places are 0 and 90 degrees on the equator: 10,008 km apart.
    rows = [("a", 0, 0.0), ("a", 0.5, 0.0), ("a", 9, 90.0), ("a", 9, 0.0), ("a", 30, 90.0), ("b", 30.01, 0.0)]
    placed = spark.createDataFrame(
        [("t", 0, i, user, at(hours), "p", longitude, 0.0) for i, (user, hours, longitude) in enumerate(rows)],
        "topic string, partition int, offset long, user string, ts timestamp, province string, "
        "longitude double, latitude double")
    found = {row.offset: row for row in buyers.impossible_travel(placed).collect()}
    assert sorted(found) == [2, 3]
    assert found[2].previous_ts == at(0.5) and found[3].km == pytest.approx(10007.54, abs=0.01)


def test_two_places_for_one_range_are_an_error(lines):
    line = "0|0|10|20|c|n|p|y|d|i|a|c|c|{}|1.5"
    same = lines([line.format("7"), line.format("7")])
    check_ip_ranges(parse_ip_ranges(same, places=True))
    with pytest.raises(RangeTableError):
        check_ip_ranges(parse_ip_ranges(lines([line.format("7"), line.format("8")]), places=True))


def test_a_price_that_comes_back_starts_a_new_period(spark):
    rows = [(0, 5.0), (1, 5.0), (30, 5.0), (31, 6.0), (31.5, 6.0), (31.6, 5.0), (200, 5.0)]
    orders = spark.createDataFrame([("c", "p", at(h), "t", 0, i, price) for i, (h, price) in enumerate(rows)],
                                   "category string, product string, ts timestamp, topic string, partition int, "
                                   "offset long, price double")
    assert [tuple(row)[2:] for row in prices.price_periods(orders).orderBy("period").collect()] == [
        (1, 5.0, at(0), at(31), 3), (2, 6.0, at(31), at(31.6), 2), (3, 5.0, at(31.6), None, 2)]


def test_peak_counts_people_once_over_midnight(spark):
    hour, day = 3600, 86_400
    uses = [(1, "a", day - hour, day + hour), (1, "a", day, day + 2 * hour), (1, "b", day + hour, day + 3 * hour),
            (1, "a", day + 2 * hour, day + 5 * hour), (2, "a", 0, 3 * day), (2, "b", day, 2 * day)]
    found = audience.peak_users(spark.createDataFrame(uses, "app_id long, mdn string, start long, end long"))
    assert [(r.app_id, r.peak_users, r.peak_start.timestamp(), r.peak_end.timestamp())
            for r in found.orderBy("app_id").collect()] == [
        (1, 2, day + hour, day + 3 * hour), (2, 2, day, 2 * day)]


def test_reach_plan_equals_choosing_by_hand(spark, tables):
    plan = [tuple(row) for row in audience.campaign_reach_job(spark, tables).orderBy("rank").collect()]
    women = {r.mdn for r in profiles.profile_refresh_job(spark, tables).where("female > male").collect()}
    users = {}
    for row in profiles.usage_totals_job(spark, tables).collect():
        if row.mdn in women and int(row.app_id) < 2**63:
            users.setdefault(int(row.app_id), set()).add(row.mdn)
    reached, expected = set(), []
    for rank in range(1, 11):
        app = min(users, key=lambda a: (-len(users[a] - reached), a))
        added = len(users[app] - reached)
        if not added:
            break
        reached |= users[app]
        expected.append((rank, app, added, len(reached), len(reached) / len(women)))
    assert plan == expected


def test_reach_plan_ends_when_nobody_is_added(spark):
    uses = spark.createDataFrame([("a", 2), ("a", 1), ("b", 1), ("x", 3)], "mdn string, app_num long")
    target = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "mdn string")
    assert [tuple(r) for r in audience.reach_plan(uses, target).collect()] == [(1, 1, 2, 2, 0.5)]
    assert audience.reach_plan(uses, target.limit(0)).count() == 0


def auc(rows):
    """Share of pairs in which the absent subscriber has the higher risk."""
    ranked, below, score = {}, 0, 0.0
    for row in rows:
        ranked.setdefault(row.churn_risk, [0, 0])[row.returned] += 1
    for risk in sorted(ranked):
        absent, returned = ranked[risk]
        score += absent * (below + returned / 2)
        below += returned
    return score / (below * (len(rows) - below))


def test_churn_forecast_ranks_those_who_stayed_away(spark, data_root):
    rows = churn.churn_forecast_job(spark, os.path.join(data_root, "sf0.1")).collect()
    assert all(0 <= row.churn_risk <= 1 for row in rows) and auc(rows) >= 0.75


def test_churn_risk_ignores_the_days_it_forecasts(spark, tables):
    days = churn.uses_by_day(spark.read.parquet(os.path.join(tables, "usage_log.parquet")))
    last = days.agg(F.max("log_date")).first()[0]
    before = days.where(F.col("log_date") <= last - datetime.timedelta(days=3))
    found = churn.churn_forecast(days, last).select("mdn", "churn_risk").collect()
    assert sorted(found) == sorted(churn.churn_forecast(before, last).select("mdn", "churn_risk").collect())


@pytest.mark.parametrize("dates,known", [(1, False), (3, False), (4, True), (6, True)])
def test_churn_forecast_with_a_short_log(spark, dates, known):
    rows = [(f"u{i}", DAY + datetime.timedelta(days=d), 1) for i in range(6) for d in range(dates) if (i + d) % 3]
    days = spark.createDataFrame(rows, "mdn string, log_date date, uses long")
    found = collect(churn.churn_forecast(days, DAY + datetime.timedelta(days=dates + 2)))
    assert found and all((row[2] is not None) == known for row in found)
