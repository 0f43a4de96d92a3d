from decimal import ROUND_HALF_UP, Decimal
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from logloom.functions.ip import ip_number, is_strict_ipv4
from logloom.functions.numbers import finite_decimal, finite_float, round_half_away_3
from logloom.functions.text import split_fields
from logloom.session import checkpoint_root


def java_split(text, delim):
    """The JVM's String.split with a literal delimiter: trailing empties dropped."""
    if text == "":
        return [""]
    parts = text.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_matches_jvm_semantics(spark):
    samples = ["", "///", "a/b//", "a//b", "/a", "x|y\n", "a/b/ ", " / "]
    df = spark.createDataFrame([(s,) for s in samples], "value string")
    got = {r["value"]: list(r["f"]) for r in df.select("value", split_fields("value", "/").alias("f")).collect()}
    assert got == {s: java_split(s, "/") for s in samples}


def test_split_of_null_is_null(spark):
    df = spark.createDataFrame([(None,)], "value string")
    assert df.select(split_fields("value", "|").alias("f")).collect()[0]["f"] is None


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="ab| \t", max_size=8), min_size=1, max_size=8))
def test_split_property(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "value string")
    rows = df.select("value", split_fields("value", "|").alias("f")).collect()
    for r in rows:
        assert list(r["f"]) == java_split(r["value"], "|")


def test_ip_number_fold(spark):
    cases = {"1.0.1.0": 16777472, "010.20.30.40": (10 << 24) + (20 << 16) + (30 << 8) + 40,
             "256.1.1.1": (256 << 24) | (1 << 16) | (1 << 8) | 1, "1.2.3": None,
             "1.2.3.4.5": None, " 1.2.3.4": None, "": None, "::1": None, "-": None}
    df = spark.createDataFrame([(k,) for k in cases], "ip string")
    got = {r["ip"]: r["n"] for r in df.select("ip", ip_number("ip").alias("n")).collect()}
    assert got == cases


def test_strict_ipv4(spark):
    good = ["1.0.0.0", "255.255.255.255", "10.0.0.1"]
    bad = ["0.0.0.1", "01.2.3.4", "1.2.3.04", "256.1.1.1", "1.2.3", "", "1.2.3.4 ", "1.2.3.4\n"]
    df = spark.createDataFrame([(s,) for s in good + bad] + [(None,)], "ip string")
    got = {r["ip"]: r["ok"] for r in df.select("ip", is_strict_ipv4("ip").alias("ok")).collect()}
    assert all(got[g] for g in good)
    assert not any(got[b] for b in bad)
    assert got[None] is False


def test_number_checks(spark):
    texts = ["12.5", "8", "1e2", "-1", "abc", "NaN", "Infinity", "inf", "", " 2", "1.5d",
             "1e39", "1e400", ".5", "5.", "4\t"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = {r["t"]: (r["d"], r["f"]) for r in
            df.select("t", finite_decimal("t").alias("d"), finite_float("t").alias("f")).collect()}
    assert rows["12.5"] == (12.5, 12.5)
    assert rows["1e2"][0] == 100.0
    assert rows["1e39"][0] == 1e39 and rows["1e39"][1] is None
    for t in ["abc", "NaN", "Infinity", "inf", "", " 2", "1.5d", "1e400", "4\t"]:
        assert rows[t] == (None, None), t


def test_quantity_widening(spark):
    df = spark.createDataFrame([("0.1",)], "q string")
    total = df.select((F.lit(10.0) * finite_float("q").cast("double")).alias("t")).collect()[0]["t"]
    assert total == 1.0000000149011612


def exact_round(x):
    if x == 0:
        return 0.0
    v = float(Decimal(abs(x)).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP))
    return v if x > 0 else 0.0 - v


def test_rounding_half_way_values(spark):
    values = [k / 10000 for k in range(5, 10000, 10)] + [0.1235, 0.0005, 1.0, 0.0, -0.1235, -0.0004]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["r"] for r in df.select(round_half_away_3("x").alias("r")).collect()]
    assert got == [exact_round(v) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-50, max_value=50, allow_nan=False), min_size=1, max_size=20))
def test_rounding_property(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r["r"] for r in df.select(round_half_away_3("x").alias("r")).collect()]
    assert got == [exact_round(v) for v in values]


@pytest.mark.parametrize("master, allowed", [("local[4]", True), ("local", True), ("local[*]", True),
                                             ("local-cluster[2,1,1024]", False), ("yarn", False)])
def test_cluster_needs_a_shared_folder(master, allowed):
    settings = {"spark.sql.warehouse.dir": "file:/w"}
    conf = SimpleNamespace(get=lambda key, default=None: settings.get(key, default), set=settings.__setitem__)
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: "there")
    session = SimpleNamespace(conf=conf, sparkContext=context)
    if allowed:
        assert checkpoint_root(session) == "file:/w/logloom_jobs"
    else:
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            checkpoint_root(session)
