"""Queries without an exact SQL statement, checked against brute force on sf0.01."""

import os

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from logloom.plans import labels, orders, profiles


def exact_round(x):
    if x == 0:
        return 0.0
    v = float(Decimal(abs(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))
    return v if x > 0 else 0.0 - v


def plain_sum(values):
    total = values[0]
    for v in values[1:]:
        total = total + v
    return total


def python_refresh(totals, weights, priors):
    apps = {}
    for mdn, app, t in totals:
        apps.setdefault(mdn, [])
        if int(app) in weights:
            apps[mdn].append((app, float(t), weights[int(app)]))
    out = {}
    for mdn in set(priors) | set(apps):
        p = list(priors.get(mdn, [0.5, 0.5, 0.2, 0.2, 0.2, 0.2, 0.2]))
        for _, t, w in sorted(apps.get(mdn, []), key=lambda a: a[0], reverse=True):
            for lo, hi in ((0, 2), (2, 7)):
                d = plain_sum(p[lo:hi]) + plain_sum(list(w[lo:hi])) * t
                if d != 0:
                    p[lo:hi] = [(p[i] + w[i] * t) / d for i in range(lo, hi)]
        out[mdn] = [exact_round(x) for x in p]
    return out


def test_profile_refresh_equals_python_fold(spark, tables):
    usage = profiles.kept_usage(profiles._usage(spark, tables))
    totals = [tuple(r) for r in profiles.usage_totals(usage)
              .select("mdn", "app_id", "total_duration").collect()]
    weights = {r["app_id"]: tuple(r)[1:8] for r in profiles._weights(spark, tables).collect()}
    priors = {r["mdn"]: list(r)[1:] for r in profiles._stored(spark, tables).collect()}
    expected = python_refresh(totals, weights, priors)
    got = {r["mdn"]: list(r)[1:] for r in profiles.profile_refresh_job(spark, tables).collect()}
    assert got == expected


def test_profile_text_lines_print_shortest_decimals(spark, tables):
    priors = {r["mdn"]: list(r)[1:] for r in profiles._stored(spark, tables).collect()}
    got = {r["mdn"]: r["line"] for r in profiles.profile_text_lines_job(spark, tables).collect()}
    assert got == {m: m + "|" + "|".join(repr(exact_round(v)) for v in vals) + "|"
                   for m, vals in priors.items()}


def test_refresh_diff_statuses(spark, tables):
    before = {r["mdn"]: tuple(r)[1:] for r in profiles._stored(spark, tables).collect()}
    after = {r["mdn"]: tuple(r)[1:] for r in profiles.profile_refresh_job(spark, tables).collect()}
    diff = {r["mdn"]: r for r in profiles.profile_refresh_diff_job(spark, tables).collect()}
    assert set(diff) == set(after)
    for mdn, row in diff.items():
        if mdn not in before:
            assert row["status"] == "new"
        else:
            assert row["status"] == ("updated" if after[mdn] != before[mdn] else "unchanged")
            assert abs(row["male_change"] - (after[mdn][0] - before[mdn][0])) < 1e-12


def test_distinct_subscriber_estimates(spark, tables):
    usage = profiles.kept_usage(profiles._usage(spark, tables))
    exact = {r[0]: r[1] for r in profiles.with_app_number(usage).groupBy("app_num")
             .agg(F.count_distinct("mdn")).collect()}
    approx = {r[0]: r[1] for r in profiles.approx_subscribers_by_app(usage).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items())


def test_total_quantiles_within_rank_error(spark, tables):
    clean = orders._clean(spark, tables)
    totals = {}
    for r in clean.select("category", "total").collect():
        totals.setdefault(r[0], []).append(r[1])
    for row in orders.total_quantiles(clean).collect():
        values = sorted(totals[row["category"]])
        n = len(values)
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            ranks = [i + 1 for i, v in enumerate(values) if v == row[name]]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_classifier_beats_majority_on_held_out_subscribers(spark, data_root):
    # The larger tables give a few hundred held-out subscribers.
    tables = os.path.join(data_root, "sf0.1")
    usage = profiles.kept_usage(profiles._usage(spark, tables))
    known = labels._labels(spark, tables).where(F.col("gender").isNotNull())
    held_out = F.abs(F.hash("mdn")) % 5 == 0
    train, test = known.where(~held_out), known.where(held_out)
    # Label-derived features see only the training labels.
    features = labels.model_features(usage, profiles._weights(spark, tables), train).cache()
    gender_model, age_model = labels.train_and_score(features, train)
    scored = labels.score(features.join(test.select("mdn"), "mdn"), gender_model, age_model)
    judged = scored.join(test.select("mdn", "gender"), "mdn")
    n = judged.count()
    correct = judged.where(F.col("predicted_gender") == F.col("gender")).count()
    majority = max(test.groupBy("gender").count().collect(), key=lambda r: r["count"])["count"]
    assert n >= 200
    assert correct / n > majority / test.count()
    features.unpersist()
