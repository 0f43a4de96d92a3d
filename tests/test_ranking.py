from pyspark.sql import functions as F

from logloom.operators.ranking import positions_within_groups
from logloom.plans import ranking

# Invented URL log lines covering ties, a query string and a malformed line.
GOLDEN = [
    "http://math.example.com/ann",
    "http://math.example.com/ann",
    "http://math.example.com/ann/notes",
    "http://math.example.com/bo",
    "http://math.example.com/bo",
    "http://math.example.com/bo",
    "http://math.example.com/cy",
    "http://art.example.com/di?ref=1",
    "http://art.example.com/",
]


def counts(spark, lines):
    return ranking.count_visits(ranking.extract_visits(lines(GOLDEN)))


def test_extract_visits_drops_malformed(spark, lines):
    visits = ranking.extract_visits(lines(GOLDEN)).collect()
    assert len(visits) == 8
    assert ("art", "di?ref=1") in [tuple(r) for r in visits]


def test_whole_ranking(spark, lines):
    ranked = ranking.ranked_teachers(counts(spark, lines))
    math = sorted((r["position"], r["teacher"], r["visits"])
                  for r in ranked.where("subject = 'math'").collect())
    assert math == [(1, "ann", 3), (2, "bo", 3), (3, "cy", 1)]


def test_top_two_breaks_ties_by_name(spark, lines):
    top = ranking.top_teachers(counts(spark, lines), 2)
    assert sorted(tuple(r) for r in top.collect()) == [
        ("art", "di?ref=1", 1, 1), ("math", "ann", 3, 1), ("math", "bo", 3, 2)]


def test_top_distinct_counts_collapse_ties(spark, lines):
    top = ranking.top_distinct_counts(counts(spark, lines), 2)
    assert sorted(tuple(r) for r in top.collect()) == [
        ("art", 1, "di?ref=1", 1), ("math", 1, "ann", 3), ("math", 2, "cy", 1)]


def test_sql_variant_equals_dataframe_variant(spark, lines):
    visits = ranking.extract_visits(lines(GOLDEN))
    a = ranking.top_teachers_sql(spark, visits, 2).collect()
    b = ranking.top_teachers(ranking.count_visits(visits), 2).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_subject_ranking_is_exact_match(spark, lines):
    result = ranking.subject_ranking(counts(spark, lines), "math")
    assert sorted(tuple(r) for r in result.collect()) == [("ann", 3, 1), ("bo", 3, 2), ("cy", 1, 3)]
    assert ranking.subject_ranking(counts(spark, lines), "Math").count() == 0


def test_rejects_report(spark, lines):
    rejects = ranking.visit_line_rejects(lines(GOLDEN + ["", "-", "", "http:/x"]))
    assert sorted(tuple(r) for r in rejects.collect()) == [
        ("", 2), ("-", 1), ("http://art.example.com/", 1), ("http:/x", 1)]


def test_positions_of_a_group_spread_over_many_tasks(spark):
    # One hot group holding most rows: positions must still be 1..n without gaps.
    rows = [("hot", f"t{i:05d}", i % 97) for i in range(3000)] + [("cold", "x", 1)]
    df = spark.createDataFrame(rows, "subject string, teacher string, cnts bigint")
    ranked = positions_within_groups(df, ["subject"], [F.desc("cnts"), F.asc("teacher")])
    got = [(r["teacher"], r["position"]) for r in ranked.where("subject = 'hot'").collect()]
    expected = sorted(rows[:3000], key=lambda r: (-r[2], r[1]))
    assert sorted(got, key=lambda x: x[1]) == [(t, i + 1) for i, (_, t, _) in enumerate(expected)]


def test_rankings_written_per_subject_folder(spark, lines, tmp_path):
    odd = GOLDEN + ["http://a b.example.com/x", "http://a%2Fb.example.com/y"]
    ranked = ranking.ranked_teachers(ranking.count_visits(ranking.extract_visits(lines(odd))))
    out = str(tmp_path / "by_subject")
    ranking.write_rankings_by_subject(ranked, out)
    back = spark.read.schema("teacher string, visits bigint, subject string").parquet(out)
    assert sorted(r["subject"] for r in back.select("subject").distinct().collect()) == [
        "a b", "a%2Fb", "art", "math"]
    math = back.where("subject = 'math'").select("teacher", "visits")
    assert [tuple(r) for r in math.collect()] == [("ann", 3), ("bo", 3), ("cy", 1)]


def test_top_n_plan_limits_before_shuffle(spark, lines):
    plan = ranking.top_teachers(counts(spark, lines), 2)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_positions_are_gapless_with_further_columns(spark):
    rows = spark.range(20_000).selectExpr("IF(id % 3 = 0, 'a', 'b') AS g", "id", "uuid() AS extra")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = positions_within_groups(rows, ["g"], ["id"]).groupBy("g").agg(
            F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position"))
        assert sorted(map(tuple, got.collect())) == [("a", 6667, 6667, 1, 6667),
                                                     ("b", 13333, 13333, 1, 13333)]
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
